"""All stages of the corpus pipeline over made-up documents with odd ids and texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ra so tu ve".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture()
def tables(spark, scratch):
    """Writes the tables of the pipeline around given (id, text) documents."""
    def write(rows):
        docs = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
        spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([(1, prose(900, 60)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return write


def test_documents_with_odd_ids_stay(spark, tables):
    clean = [(None, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (5, prose(5)), (6, None), (7, ""), (8, " \n "), (9, "one")]
    copies = [(5, prose(5)), (10, prose(3))]
    leaks = [(None, f"{prose(11)} {prose(900, 60)} {prose(12)}"), (3, f"{prose(900, 60)} {prose(13)}")]
    got = corpus_pipeline.run(spark, tables(clean + copies + leaks)).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in got) == sorted((i or -1, t or "") for i, t in clean)


def test_an_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
