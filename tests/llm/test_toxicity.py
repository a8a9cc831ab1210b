"""Evidence counts of the toxicity field."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from kestrel.llm import toxicity


def test_evidence_is_handed_on_in_parts_that_add_up(monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED", 2, raising=False)
    # texts made up for the test
    batch = pa.RecordBatch.from_pydict({"text": ["bad dog", "dog", None, "bad bad cat"], "toxic": [1, 0, 0, 1],
                                        "trial": [True, False, True, False]})
    parts = list(toxicity._count_evidence(iter([batch])))
    assert len(parts) > 1
    total = Counter()
    for part in parts:
        for row in part.to_pylist():
            total.update({(row["evidence"], c): n for c, n in row.items() if c != "evidence"})
    assert [total["0dog", c] for c in ("toxic", "clean", "trial_toxic", "trial_clean")] == [1, 1, 1, 0]
    assert [total["0bad", c] for c in ("toxic", "clean", "trial_toxic", "trial_clean")] == [2, 0, 1, 0]
