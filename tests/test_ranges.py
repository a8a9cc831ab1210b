"""Number ranges against plain sets, and the missing chunks of made-up and given logs."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from kestrel.operators import ranges
from kestrel.operators.udf import _Fold
from kestrel.plans.chunks import chunk_log, missing_chunk_ranges, missing_ranges
from tests import brute

NUMBERS = st.lists(st.integers(0, 40))


@given(NUMBERS)
def test_ranges_hold_what_a_set_holds(numbers):
    fold = _Fold(ranges.union)
    fold.add([])
    for n in numbers:
        fold.add(ranges.single(n))
    got = fold.result()
    assert {n for a, b in zip(got[::2], got[1::2]) for n in range(a, b + 1)} == set(numbers)
    assert all(later > earlier + 1 for earlier, later in zip(got[1::2], got[2::2]))
    missing = [n for a, b in ranges.gaps(got) for n in range(a, b + 1)]
    assert missing == [n for n in range(max(numbers, default=0)) if n not in numbers]


def test_a_gap_of_any_length_is_one_row(spark):
    rng = random.Random(1)
    hot = [("hot", n) for n in range(30000) if n % 1000] + [("hot", 10**18)]
    rows = [*hot, *hot[:500], ("all", 0), ("all", 1), ("late", 2**63 - 1), ("none", 0)]
    rng.shuffle(rows)
    got = {tuple(r) for r in missing_ranges(spark.createDataFrame(rows, "user_id string, seq bigint").repartition(5)).collect()}
    want = {("hot", n, n, 1) for n in range(0, 30000, 1000)} | {("hot", 30000, 10**18 - 1, 10**18 - 30000)}
    assert got == want | {("late", 0, 2**63 - 2, 2**63 - 1)}


def test_missing_chunks_of_a_log(spark, odd):
    log = [(r.msg_offset, r.message_id, r.data) for r in chunk_log(spark, odd).collect()]
    numbers = {}
    for user, seq in brute.latest(brute.route_all(log)):
        numbers.setdefault(user, []).append(seq)
    want = set()
    for user, seqs in numbers.items():
        for before, after in zip([-1, *sorted(seqs)], sorted(seqs)):
            if after > before + 1:
                want.add((user, before + 1, after - 1, after - before - 1))
    assert {tuple(r) for r in missing_chunk_ranges(spark, odd).collect()} == want
