"""A corpus cleaned for training and turned into token pieces, stage by stage.

Toxic documents go, then passages that earlier documents have, then near
duplicates but for one of each group, then documents that hold benchmark
passages; what is left is encoded. Every stage is written before the next one
reads it. Documents with a null or repeated id, without text or with a blank one
pass through like any other, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, stored
from kestrel.llm.decontamination import contaminated
from kestrel.llm.line_dedup import without_shared_passages
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.pieces import encode_pieces, piece_model
from kestrel.llm.toxicity import fit_field, toxic_scores, training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    field = fit_field(training_rows(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), F.lit(False)))
    return toxic_scores(docs, field, "text").where("predicted = 0").select(*docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those left without a word go."""
    cut = without_shared_passages(docs, "doc_id", "text")
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (cut.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents without an id or with a repeated one are told apart by their texts; only
    rows that repeat both are copies, of which one stays.
    """
    kept = near_duplicates(docs, "doc_id", "text").where("kept").select(
        F.col("doc_id").alias("__id"), F.col("print").alias("__print")).distinct()
    rows = docs.withColumn("__text", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(kept["__id"]) & (rows["__text"] == kept["__print"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text"]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages. A text is known by its hash, so ids may be null or repeated."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("__text")).distinct()
    return docs.withColumn("__text", F.xxhash64("text")).join(leaks, "__text", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return encode_pieces(docs, "doc_id", "text", piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_passages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in turn."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
