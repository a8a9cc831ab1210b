"""Text operators: word counts, lexicon sentiment, gazetteer entities, extractive summaries.

All of them tokenize with :func:`kestrel.functions.text.tokenize` inside the
JVM. Lexicon and gazetteer look-ups first keep only matching tokens with
array filters inside each row, so only matches are exploded, and the
(bounded, caller-given) lexicon or gazetteer is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import sentences, tokenize
from kestrel.session import work_root


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """(word, count) over all texts; the aggregate combines per task before the shuffle."""
    return (df.select(F.explode(tokenize(text_col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def global_position(df: DataFrame, order: list, out: str = "position") -> DataFrame:
    """Add a 1-based position in a total order without a single-partition window.

    The rows are range-sorted, each partition's rows are numbered in sort
    order, and a running total of the (few) partition sizes is added. The
    sorted, numbered rows are checkpointed so both uses see the same order.
    """
    numbered = (df.orderBy(*order)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id()))
    work_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (numbered.join(F.broadcast(starts), "_pid")
                    .withColumn(out, (F.col("_start") + in_part + 1).cast("bigint"))
                    .drop("_pid", "_mid", "_start"))


def lexicon_frame(spark: SparkSession, lexicon: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(w.lower(), int(v)) for w, v in lexicon.items()],
                                 "word string, weight bigint")


def sentiment(spark: SparkSession, df: DataFrame, id_col: str, text_col: str,
              lexicon: dict[str, int]) -> DataFrame:
    """Score = sum of lexicon weights of all word occurrences; label by its sign."""
    words = list({w.lower() for w in lexicon})
    hits = F.filter(tokenize(text_col), lambda w: w.isin(words))
    matched = (df.select(id_col, F.explode(hits).alias("word"))
                 .join(F.broadcast(lexicon_frame(spark, lexicon)), "word")
                 .groupBy(id_col).agg(F.sum("weight").alias("score"),
                                      F.count(F.lit(1)).alias("matches")))
    out = (df.select(id_col).join(matched, id_col, "left")
             .select(id_col, F.coalesce("score", F.lit(0)).cast("bigint").alias("score"),
                     F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))
    label = (F.when(F.col("score") > 0, F.lit("positive"))
              .when(F.col("score") < 0, F.lit("negative")).otherwise(F.lit("neutral")))
    return out.withColumn("label", label)


def _entry_key(name: str) -> list[str]:
    import re
    return re.findall(r"[^\W]+", name.lower())


def entities(spark: SparkSession, df: DataFrame, id_col: str, text_col: str,
             gazetteer: list[tuple[str, str]]) -> DataFrame:
    """Mentions per document and gazetteer entry (consecutive words, overlaps counted).

    Tokens are computed once per row; for each n-gram length in the
    gazetteer the n-grams are built by zipping the token array with its
    shifted copies (linear in the text), and filtered to gazetteer keys so
    only matches leave the row.
    """
    entries = [(name, etype, " ".join(_entry_key(name)), len(_entry_key(name)))
               for name, etype in gazetteer]
    keys = sorted({e[2] for e in entries})
    lengths = sorted({e[3] for e in entries if e[3] > 0})
    toks = F.col("_toks")
    grams = []
    for n in lengths:
        g = toks
        for k in range(1, n):
            shifted = F.slice(toks, k + 1, F.greatest(F.size(toks) - F.lit(k), F.lit(1)))
            g = F.zip_with(g, shifted, lambda a, b: F.concat(a, F.lit(" "), b))
        grams.append(F.filter(g, lambda s: s.isin(keys)))
    hits = F.flatten(F.array(*grams)) if len(grams) > 1 else grams[0]
    table = spark.createDataFrame([(e[0], e[1], e[2]) for e in entries],
                                  "entity string, entity_type string, key string")
    return (df.select(id_col, tokenize(text_col).alias("_toks"))
              .select(id_col, F.explode(hits).alias("key"))
              .join(F.broadcast(table), "key")
              .groupBy(id_col, "entity", "entity_type")
              .agg(F.count(F.lit(1)).alias("mentions")))


def extractive_summary(df: DataFrame, id_col: str, text_col: str, top: int = 3) -> DataFrame:
    """The ``top`` best sentences per document, joined in document order.

    A sentence's score is the mean, over its word occurrences, of each
    word's frequency in the whole document (0 without words); ties go to
    the earlier sentence. Work is spread as (document, word) and
    (document, sentence) rows, so long documents are not one task's sort.
    """
    sents = df.select(id_col, F.posexplode(sentences(text_col)).alias("sidx", "sentence"))
    occ = sents.select(id_col, "sidx", F.explode(tokenize("sentence")).alias("word"))
    freq = occ.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("f"))
    scored = (occ.join(freq, [id_col, "word"])
                 .groupBy(id_col, "sidx").agg(F.sum("f").alias("fsum"),
                                              F.count(F.lit(1)).alias("nw")))
    per_sent = (sents.join(scored, [id_col, "sidx"], "left")
                     .select(id_col, "sidx", "sentence",
                             F.coalesce(F.col("fsum") / F.col("nw"), F.lit(0.0)).alias("score")))
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc("score"), "sidx"))
    best = per_sent.withColumn("_r", rank).where(F.col("_r") <= top)
    summary = best.groupBy(id_col).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("sidx", "sentence"))), lambda s: s["sentence"]),
        " ").alias("summary"))
    counts = sents.groupBy(id_col).agg(F.count(F.lit(1)).alias("sentences"))
    return (df.select(id_col).join(counts, id_col, "left").join(summary, id_col, "left")
              .select(id_col, F.coalesce("sentences", F.lit(0)).cast("bigint").alias("sentences"),
                      F.coalesce("summary", F.lit("")).alias("summary")))


def annotate(df: DataFrame, id_col: str, content_col: str, model_factory,
             ) -> DataFrame:
    """Run a caller-supplied detection model over content, one model per task.

    ``model_factory()`` returns a callable mapping one content value to a
    list of (description, score) pairs; it is built once per task inside
    ``mapInPandas``. A failure is kept as an ``error`` row for that object
    instead of failing the job. Output: id, description, score, error.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    schema = T.StructType.fromDDL(
        f"{id_col} {id_type}, description string, score double, error string")

    def run(batches):
        import pandas as pd
        model = model_factory()
        for pdf in batches:
            out = []
            for oid, content in zip(pdf[id_col], pdf[content_col]):
                try:
                    found = list(model(content))
                    if not found:
                        out.append((oid, None, None, None))
                    for desc, score in found:
                        out.append((oid, str(desc), float(score), None))
                except Exception as exc:
                    out.append((oid, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=[id_col, "description", "score", "error"])

    return df.select(id_col, content_col).mapInPandas(run, schema)
