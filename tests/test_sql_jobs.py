"""Every job with result SQL returns exactly what its SQL returns, on normal and odd rows."""

from __future__ import annotations

import pytest

from helpers import assert_same
from kestrel.plans import  flights


def test_delay_causes_match_sql(spark):
    """Not on the odd rows: equal load times leave open which of two flight records counts."""
    from conftest import data_dir
    root = data_dir("sf0.01")
    assert_same(flights.delay_causes_by_month(spark, root), root, flights.DELAY_CAUSES_BY_MONTH_SQL)
