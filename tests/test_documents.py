"""Notice decoding, word counts, summaries, sentiment and entities."""

from __future__ import annotations

import base64
import json

import pytest

import brute
from helpers import assert_same
from kestrel.operators import text_ops
from kestrel.plans import documents
from kestrel.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    from conftest import data_dir
    return data_dir(request.param)


def test_decode_matches_sql(spark, root):
    assert_same(documents.decode_notices(read_table(spark, root, "upload_notices")), root,
                documents.UPLOAD_EVENT_DECODE_SQL)


def test_decode_edge_cases(spark):
    def b64(obj):
        return base64.b64encode(json.dumps(obj).encode()).decode()
    good = {"bucket": "b", "name": "dir/é x.pdf", "contentType": "application/pdf",
            "generation": "12"}
    rows = [(1, b64(good)), (2, None), (3, "YWJj="), (4, base64.b64encode(b"<html>").decode()),
            (5, b64({**good, "contentType": "Application/PDF"})),
            (6, b64({k: v for k, v in good.items() if k != "bucket"})),
            (7, b64({**good, "generation": 12})), (8, base64.b64encode(b"\xff\xfe").decode())]
    df = spark.createDataFrame(
        [(i, (d, f"m{i}")) for i, d in rows],
        "notice_id bigint, message struct<data: string, message_id: string>")
    got = {r.notice_id: (r.status, r.reason, r.uri, r.generation)
           for r in documents.decode_notices(df).collect()}
    assert got == {1: ("accepted", None, "gs://b/dir/é x.pdf", 12),
                   2: ("rejected", "bad_payload", None, None),
                   3: ("rejected", "bad_payload", None, None),
                   4: ("rejected", "bad_payload", None, None),
                   5: ("rejected", "not_pdf", None, 12),
                   6: ("rejected", "no_object", None, 12),
                   7: ("accepted", None, "gs://b/dir/é x.pdf", None),
                   8: ("rejected", "bad_payload", None, None)}


def test_json_roundtrip_is_lossless(spark, root, scratch):
    decoded = documents.decode_notices(read_table(spark, root, "upload_notices"))
    documents.write_json_records(decoded, f"{scratch}/j")
    back = documents.read_json_records(spark, f"{scratch}/j", documents.DECODED_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, decoded.collect()), key=repr)


def test_word_counts_match_brute_force(spark, root):
    texts = [r.body for r in read_table(spark, root, "stored_docs").select("body").collect()]
    want = brute.word_counts(texts)
    got = {r.word: r["count"] for r in documents.word_count_lines(
        documents.bodies(spark, root), "body").collect()}
    assert got == dict(want)


def test_word_count_example(spark):
    df = spark.createDataFrame([("Don't re-use Été_1, été_1",)], "t string")
    got = {r.word: r["count"] for r in text_ops.word_counts(df, "t").collect()}
    assert got == {"don": 1, "t": 1, "re": 1, "use": 1, "été_1": 2}


def test_sorted_csv_positions_and_files(spark, root, scratch):
    texts = spark.createDataFrame(
        [(r.body,) for r in documents.bodies(spark, root).collect()], "value string")
    ranked = documents.sorted_word_counts(texts, "value")
    assert_same(ranked, root, documents.WORD_COUNT_SORTED_CSV_SQL)
    documents.write_sorted_csv(ranked, f"{scratch}/csv", single_file=True)
    documents.write_sorted_csv(ranked, f"{scratch}/csv", single_file=True)
    back = spark.read.option("header", True).csv(f"{scratch}/csv")
    rows = [(r.word, int(r["count"])) for r in back.collect()]
    want = [(r.word, r["count"]) for r in ranked.orderBy("position").collect()]
    assert rows == want


def test_word_count_text_entry_point(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", encoding="utf-8") as fh:
        fh.write("Cloud data, cloud\n\nDATA flow's\n")
    documents.write_word_count_text(spark, f"{scratch}/in", f"{scratch}/out")
    documents.write_word_count_text(spark, f"{scratch}/in", f"{scratch}/out")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["cloud: 2", "data: 2", "flow: 1", "s: 1"]


def test_summary_matches_brute_force(spark, root):
    docs = read_table(spark, root, "stored_docs").where("body is not null")
    want = {r.object_id: brute.summary(r.body) for r in docs.collect()}
    got = {r.object_id: (r.sentences, r.summary)
           for r in documents.extractive_summary(spark, root).collect()}
    assert got == want


def test_sentiment_and_entities_match_sql(spark, root):
    assert_same(documents.document_sentiment(spark, root), root, documents.DOCUMENT_SENTIMENT_SQL)
    assert_same(documents.document_entities(spark, root), root, documents.DOCUMENT_ENTITIES_SQL)


def test_entities_overlaps_and_short_texts(spark):
    df = spark.createDataFrame([(1, "Orla Venn venn. Orla Venn-Orla"), (2, "Norvale"), (3, "")],
                               "id bigint, t string")
    got = {(r.id, r.entity): r.mentions for r in text_ops.entities(
        spark, df, "id", "t", documents.GAZETTEER).collect()}
    assert got == {(1, "Orla Venn"): 2, (2, "Norvale"): 1}


def test_annotations_keep_errors(spark, root):
    out = documents.document_annotations(spark, root)
    docs = read_table(spark, root, "stored_docs")
    null_ids = {r.object_id for r in docs.where("body is null").collect()}
    errs = {r.object_id for r in out.where("error is not null").collect()}
    assert errs == null_ids
    assert {r.object_id for r in out.collect()} == {r.object_id for r in docs.collect()}


def test_backfill_covers_what_notices_missed_and_adds_nothing_twice(spark, odd, scratch):
    docs, notices = read_table(spark, odd, "stored_docs"), read_table(spark, odd, "upload_notices")
    accepted = {(r.bucket, r.name, r.generation) for r in documents.decode_notices(notices).where("status = 'accepted'").collect()}
    summaries = {r.object_id: r.summary for r in documents.extractive_summary(spark, odd).collect()}
    want = {r.object_id: (f"gs://{r.bucket}/{r.name}", r.generation, None if r.body is None else summaries[r.object_id])
            for r in docs.where("content_type = 'application/pdf'").collect()
            if r.generation is None or (r.bucket, r.name, r.generation) not in accepted}
    documents.backfill_summaries(docs.where("object_id % 3 > 0"), notices, f"{scratch}/out")
    for _ in range(2):
        got = documents.backfill_summaries(docs, notices, f"{scratch}/out").collect()
        assert len(got) == len(want) and {r.object_id: (r.uri, r.generation, r.summary) for r in got} == want
