"""Near-duplicate documents by SuperMinHash, banding and exact verification.

Documents are sets of word shingles. Every shingle ranks the signature's slots
by a random permutation of its own and offers slot by slot, rank first, a
random fraction; a slot keeps the smallest offer. Ranks of one shingle are
thus correlated, which lowers the variance of the estimate against independent
hash functions, and a document is done as soon as no later rank can win.

Documents with equal sets form one class, and classes that agree on a whole
band of slots are candidates. Candidates meet over the rarest shingles they share,
which spares a large group of loose copies from meeting pair by pair; see
``_roots``. Links are confirmed on whole sets and joined to components by
union-find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices, stored
from kestrel.llm.components import connected_components
from kestrel.llm.shingles import GOLDEN, mix, shingle_sets

SLOTS = 256
SLICE_BYTES = 2 << 20
MISSED = 1e-6  # largest chance that a link at the very threshold shares no band


def band_rows(similarity: float) -> int:
    """The most slots per band that keep the chance of a missed link under ``MISSED``."""
    fits = [r for r in range(1, 33) if (1 - similarity ** r) ** (SLOTS // r) <= MISSED]
    return max(fits, default=1)


def super_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures, one row of ``SLOTS`` ranks-with-fractions for each set."""
    sizes = np.array([len(s) for s in sets])
    items = np.concatenate([*sets, np.array([], np.uint64)])
    row = np.repeat(np.arange(len(sets)), sizes)
    signature = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    flat = signature.reshape(-1)
    seed = mix(items)
    byte = lambda shift: ((seed >> np.uint64(shift)) & np.uint64(255)).astype(np.int64)
    one, add, two, more = byte(0) | 1, byte(8), byte(16) | 1, byte(24)
    for rank in range(SLOTS):
        slot = (one * rank + add) & 255
        slot = ((slot ^ (slot >> 4)) * two + more) & 255
        offer = (np.uint64(rank) << np.uint64(32)) | (mix(items + np.uint64(rank + 1) * GOLDEN) >> np.uint64(32))
        np.minimum.at(flat, row * SLOTS + slot, offer)
        open_rows = signature.max(axis=1) >= np.uint64(rank + 1) << np.uint64(32)
        keep = open_rows[row]
        if not keep.any():
            break
        if not keep.all():
            items, row, one, add, two, more = (x[keep] for x in (items, row, one, add, two, more))
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each whole band of each signature."""
    bands = SLOTS // rows
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(signature), bands))
    for k in range(rows):
        key = mix(key * GOLDEN + signature[:, k:bands * rows:rows])
    return key.view(np.int64)


def _words(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [(t or b"").lower().split() for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _class_of(shingles: np.ndarray) -> bytes | None:
    return hashlib.md5(shingles.tobytes(), usedforsecurity=False).digest() if len(shingles) else None


def _sketch(width: int, rows: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(_words(part), width)
                keys = band_keys(super_min_hash(sets), rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "print": part.column("print"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "class": pa.array([_class_of(s) for s in sets], pa.binary()),
                    "bands": pa.array([k.tolist() for k in keys], pa.list_(pa.int64()))})
    return sketch


def _full_sets(width: int) -> Callable:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(_words(part), width)
                yield pa.RecordBatch.from_pydict({
                    "class": pa.array([_class_of(s) for s in sets], pa.binary()),
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return full


def _similar(common: Column, union: Column, percent: int) -> Column:
    return 100 * common >= percent * union


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each class: (shingle, class, size, at).

    Similar sets cannot differ in more than a share of their shingles, so their
    first common shingle, rarest first, is among these of both. ``at`` is the
    number of rarer ones before it.
    """
    items = sets.select("class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = items.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (items.join(counts, "shingle").groupBy("class", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common")))
    lone = F.col("size") - F.size("common")  # shingles of no other class come first
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - lone
    return (ranked.where(length > 0).withColumn("lone", lone)
            .select("class", "size", "lone", F.posexplode(F.slice("common", 1, length.cast("int"))))
            .select(F.col("col.shingle").alias("shingle"), "class", "size", (F.col("lone") + F.col("pos")).alias("at")))


def _roots(sets: DataFrame, percent: int) -> DataFrame:
    """Each class that has a similar one, with its component's smallest: (class, now).

    Classes meet over the rare shingles they share. For each such shingle some
    classes, the pivots, meet all others that are not in their component yet,
    and leave. One pivot joins a large group of copies at once; each later
    round takes 64 times as many, so that few rounds finish the rest. A round
    without a new link leaves the components as they are.
    """
    waiting = stored(_prefixes(sets, percent).withColumn("root", F.col("class")), "near-waiting")
    roots, many = sets.sparkSession.createDataFrame([], "class binary, now binary"), 1
    while True:
        pivots = (waiting.groupBy("shingle", (F.pmod(F.xxhash64("class"), F.lit(many))).alias("lot"))
                  .agg(F.min(F.struct("at", "class", "root", "size")).alias("p"),
                       F.min("root").alias("low"), F.max("root").alias("high")))
        open_ones = pivots.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        pivots = stored(pivots.select("shingle", "p")
                        .join(open_ones.where("low <> high").select("shingle"), "shingle"), "near-pivots")
        if pivots.isEmpty():
            return roots
        most = F.least(F.col("size") - F.col("at"), F.col("p.size") - F.col("p.at"))
        pairs = (waiting.join(pivots, "shingle").where(F.col("root") != F.col("p.root"))
                 .where(_similar(most, F.col("size") + F.col("p.size") - most, percent))
                 .select(F.least("class", "p.class").alias("a"), F.greatest("class", "p.class").alias("b")).distinct())
        left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
        links = stored(pairs.join(left, "a").join(right, "b")
                       .withColumn("common", F.size(F.array_intersect("x", "y")))
                       .where(_similar(F.col("common"), F.size("x") + F.size("y") - F.col("common"), percent))
                       .select("a", "b"), "near-links")
        waiting = (waiting
                   .join(pivots.select("shingle", F.col("p.class").alias("class")), ["shingle", "class"], "left_anti")
                   .join(pivots.select("shingle").distinct(), "shingle", "left_semi"))
        if not links.isEmpty():
            roots = connected_components(links.union(roots)).toDF("class", "now")
            waiting = (waiting.join(roots, "class", "left")
                       .withColumn("root", F.coalesce("now", "root")).drop("now"))
        waiting = stored(waiting, "near-waiting")
        many *= 64


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` or more.

    Returns for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included),
    ``kept`` (it is that document) and ``print``, the xxhash64 of its text, which
    tells apart rows that share an id. Words are compared with A-Z lowered.
    A null, empty or blank text has no shingles and is linked with nothing;
    equal texts are linked; of rows that repeat an id, all get that id's answer
    for their own text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    printed = rows.withColumn("print", F.xxhash64("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketches = stored(printed.mapInArrow(
        _sketch(width, band_rows(percent / 100)),
        f"doc_id {id_type}, print long, n_shingles long, class binary, bands array<long>"), "near-sketches")
    classes = (sketches.where("class is not null").groupBy("class")
               .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
               .select("class", "first.doc_id", "first.bands"))
    banded = stored(classes.select("class", "doc_id", F.explode("bands").alias("band")), "near-bands")
    full = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    wanted = stored(banded.join(full, "band", "left_semi").select("class", "doc_id").distinct(), "near-candidates")
    sets = stored(rows.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
                  .mapInArrow(_full_sets(width), "class binary, shingles array<long>")
                  .join(wanted.select("class"), "class", "left_semi").dropDuplicates(["class"]), "near-sets")
    grouped = (sketches.drop("bands").join(_roots(sets, percent), "class", "left")
               .withColumn("root", F.coalesce("now", "class")))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least.where("root is not null"), "root", "left")
            .withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "print"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", width=3, percent=85)
