"""Benchmark passages inside documents, by SimHash windows and exact checks.

A document is compared with a benchmark item through windows of the item's own
length in words. Each shingle of five words that both share says where a window
that lines them up starts. Inserted or deleted words make these starts differ
within one copy, so every start between neighbouring ones is tried as well; no
window outside that range holds more of the item. Documents whose shared
shingles could not reach the least similarity are passed over without loss.
Windows with the same words, such as copies of one passage, are handled once.

Windows and items get 64-bit SimHash fingerprints of their weighted shingles.
Fingerprints that differ in up to 23 bits agree, in at least one of eight
blocks of eight bits, on all bits but two at most. So the index holds every
block of every item with up to two bits flipped, and an equi-join finds, among
the windows and items that share shingles, all fingerprints within that radius. At the least similarity, 10 bits differ on
average, and more than 23 in about one pair of 100,000, which is then missed;
closer pairs are safer still. The candidates' similarity is then computed
from their full shingle sets: the weight of the common shingles over that of
all, a shingle weighing as much as its words are long.

Column expressions, joins and aggregates only.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import lower_ascii, read_table, stored, words

WIDTH = 5               # words in a shingle
PERCENT = 80            # least similarity
BITS, BLOCK = 64, 8     # of a fingerprint, and of one block
FLIPS = [value for value in range(1 << BLOCK) if value.bit_count() <= 2]  # of one block
RADIUS = 3 * (BITS // BLOCK) - 1
MOST_BROADCAST = 2_000_000  # benchmark shingles of about 40 bytes; more are taken in several lots


def _shingled(df: DataFrame) -> DataFrame:
    """Replace ``text`` by hashes and weights of its shingles in order, and its word count."""
    listed = df.withColumn("word", words(lower_ascii(F.col("text")))).drop("text")
    hashed = listed.select("*", F.size("word").alias("n_words"),
                           F.transform("word", lambda w: F.xxhash64(w)).alias("hash"),
                           F.transform("word", lambda w: F.length(w)).alias("size")).drop("word")
    starts = F.when(F.col("n_words") >= WIDTH, F.sequence(F.lit(0), F.col("n_words") - WIDTH)).otherwise(
        F.array().cast("array<int>"))
    at = lambda column, i: [F.get(column, i + k) for k in range(WIDTH)]
    return (hashed.withColumn("shingles", F.transform(starts, lambda i: F.xxhash64(*at("hash", i))))
            .withColumn("weights", F.transform(starts, lambda i: reduce(add, at("size", i))))
            .drop("hash", "size"))


def _fingerprints(windows: DataFrame, key: str) -> DataFrame:
    """SimHash of each row's weighted shingles: (key, length, print)."""
    items = windows.select(key, "length", F.explode(F.arrays_zip("shingles", "weights")).alias("s"))
    votes = [F.sum(F.when(F.col("s.shingles").bitwiseAND(F.lit(_signed(1 << bit))) != 0, F.col("s.weights"))
                   .otherwise(-F.col("s.weights"))).alias(f"b{bit}") for bit in range(BITS)]
    bits = [F.when(F.col(f"b{bit}") > 0, F.lit(_signed(1 << bit))).otherwise(F.lit(0)) for bit in range(BITS)]
    return items.groupBy(key, "length").agg(*votes).select(
        key, "length", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("print"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _blocks(prints: DataFrame, flips: list[int]) -> DataFrame:
    """Each block of each fingerprint, with each of the given changes."""
    shifts = F.array(*[F.lit(b) for b in range(BITS // BLOCK)])
    value = F.expr(f"cast(shiftrightunsigned(print, {BLOCK} * block) & {(1 << BLOCK) - 1} as int)")
    return (prints.withColumn("block", F.explode(shifts)).withColumn("value", value)
            .withColumn("flip", F.explode(F.array(*[F.lit(f) for f in flips])))
            .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))


def _starts(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Where windows of each text may resemble an item: (key, item_id, length, starts)."""
    # the outer form: a plain explode would first filter by, and so compute twice, the whole expression
    hits = (_shingled(docs.select("key", "text"))
            .select("key", "n_words", F.posexplode_outer(F.arrays_zip("shingles", "weights")).alias("at", "s"))
            .select("key", "n_words", "at", F.col("s.shingles").alias("shingle"), F.col("s.weights").alias("weight"))
            .join(F.broadcast(marks), "shingle"))
    lined_up = (hits.groupBy("key", "item_id", "length", "least", "n_words")
                .agg(F.sum("weight").alias("shared"), F.sort_array(F.collect_set(F.col("at") - F.col("place"))).alias("lined_up"))
                .where(F.col("shared") >= F.col("least")))
    following = lambda start, i: F.coalesce(F.get("lined_up", i + 1), start + 1)
    apart = lambda start, i: following(start, i) - start > F.col("length") - WIDTH
    runs = F.transform("lined_up", lambda start, i: F.sequence(
        start, F.when(apart(start, i), start).otherwise(following(start, i) - 1)))
    inside = lambda start: F.greatest(F.least(start, F.col("n_words") - F.col("length")), F.lit(0))
    return lined_up.select("key", "item_id", "length", F.array_distinct(F.transform(F.flatten(runs), inside)).alias("starts"))


def _windows(docs: DataFrame, starts: DataFrame) -> DataFrame:
    """The windows that begin at ``starts``, with the item that each may resemble."""
    part = lambda column: F.slice(column, F.col("start") + 1, F.col("length") - (WIDTH - 1))
    found = docs.join(starts.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    return (_shingled(found).join(starts, "key")
            .select("doc_id", "item_id", "length", "shingles", "weights", F.explode("starts").alias("start"))
            .select("doc_id", "item_id", "start", "length", part("shingles").alias("shingles"), part("weights").alias("weights"))
            .withColumn("content", F.xxhash64("shingles", "length")))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weights"])


def contaminated(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Documents with a passage similar to a benchmark item, one row for each pair.

    ``docs`` has (doc_id, text), ``items`` has (item_id, text). Returns doc_id,
    item_id, similarity of the best window, and start_word, its first word.
    A-Z are lowered. Null, empty and blank texts, and texts and items of fewer
    than five words, match nothing. Repeated rows give one result.
    """
    bench = stored(_shingled(items.select("item_id", "text")).where(F.col("n_words") >= WIDTH)
                   .withColumnRenamed("n_words", "length"), "benchmark-shingles")
    zipped = F.array_distinct(F.arrays_zip("shingles", "weights"))
    marks = bench.select("item_id", "length", F.ceil(_weight(zipped) * percent / 100).alias("least"),
                         F.posexplode("shingles").alias("place", "shingle"))
    lots = -(-marks.count() // MOST_BROADCAST) or 1
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    starts = [_starts(texts, marks.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot)) for lot in range(lots)]
    found = stored(_windows(texts, stored(reduce(DataFrame.unionByName, starts), "window-starts")), "windows")
    contents = found.groupBy("content", "length").agg(F.first("shingles").alias("shingles"), F.first("weights").alias("weights"))
    contents = stored(contents, "window-contents")
    prints = found.select("content", "item_id").distinct().join(_fingerprints(contents, "content"), "content")
    index = _blocks(_fingerprints(bench, "item_id"), FLIPS).select("item_id", "block", "value", F.col("print").alias("other"))
    near = (_blocks(prints, [0]).join(index, ["item_id", "block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= RADIUS)
            .select("content", "item_id").distinct())
    pairs = (near.join(contents.select("content", zipped.alias("a")), "content")
             .join(bench.select("item_id", zipped.alias("b")).dropDuplicates(["item_id"]), "item_id")
             .withColumn("common", _weight(F.array_intersect("a", "b")))
             .withColumn("all", _weight(F.col("a")) + _weight(F.col("b")) - F.col("common"))
             .where(100 * F.col("common") >= percent * F.col("all"))
             .select("content", "item_id", (F.col("common") / F.col("all")).alias("similarity")))
    return (found.select("doc_id", "content", "item_id", "start").join(pairs, ["content", "item_id"])
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start_word")))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
