"""Removal of passages that documents share, by aligning pairs of documents.

A run is a stretch of lines that just reaches ``LEAST_WORDS`` words, and the
earliest document that has it owns it. A later document is compared with the
owners of its runs, so a passage in very many documents leads all of them to one
partner and not to each other. Every line of a shared passage is in a run inside
it, so none is passed over. Each pair is aligned line by line with patience diff:
lines that are unique on both sides and in the same order are fixed first, the
stretches between them follow, and runs that are common but have no place in an
alignment come last. Common blocks of at least ``LEAST_WORDS`` words
are deleted from the later document; the earliest copy always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices, stored
from kestrel.llm.shingles import hashed

LEAST_WORDS = 50
SLICE_BYTES = 2 << 20
LINES_BYTES = 1 << 20  # of hashed lines


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, place and length of every line that has words."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            rows = []
            for text in part.column("text").cast(pa.binary()).to_pylist():
                found = [(i, b" ".join(w), len(w)) for i, line in enumerate((text or b"").split(b"\n"))
                         if (w := line.split())]
                rows.append(found)
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            flat = [x for row in rows for x in row]
            column = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("print"), column(hashed([line for _, line, _ in flat]).view(np.int64), pa.int64()),
                 column([i for i, _, _ in flat], pa.int32()), column([n for _, _, n in flat], pa.int32())],
                ["doc_id", "print", "lines", "places", "sizes"])


def runs(lines: np.ndarray, sizes: np.ndarray, least: int) -> list[tuple[int, int, bytes]]:
    """Start, end and content of the shortest runs of ``least`` words from and up to each line.

    Together, those inside a passage of ``least`` words or more cover all its lines.
    """
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.searchsorted(total, total + least)
    starts = np.searchsorted(total, total - least, "right") - 1
    places = {(i, j) for i, j in enumerate(ends.tolist()) if j < len(total)}
    places.update((i, j) for j, i in enumerate(starts.tolist()) if i >= 0)
    data = np.asarray(lines, np.int64).tobytes()
    return [(i, j, data[8 * i:8 * j]) for i, j in sorted(places)]


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of common lines by patience diff, in order."""
    pairs, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: j for j, line in enumerate(b[b0:b1], b0) if in_b[line] == 1}
        unique = [(i, place[line]) for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and line in place]
        # longest chain that rises on both sides
        tops: list[int] = []
        chain: list[int] = []
        before: list[int] = []
        for k, (_, j) in enumerate(unique):
            at = bisect_left(tops, j)
            before.append(chain[at - 1] if at else -1)
            tops[at:at + 1] = [j]
            chain[at:at + 1] = [k]
        k = chain[-1] if chain else -1
        end_a, end_b = a1, b1
        while k >= 0:
            i, j = unique[k]
            pairs.append((i, j))
            open_parts.append((i + 1, end_a, j + 1, end_b))
            end_a, end_b, k = i, j, before[k]
        if chain:
            open_parts.append((a0, end_a, b0, end_b))
    return sorted(pairs)


def common_blocks(earlier: list[int], later: list[int], sizes: list[int], least: int) -> list[int]:
    """Positions in ``later`` of all common blocks of ``least`` words or more.

    Blocks that changed their order do not fit one alignment. So lines that have
    been aligned, in blocks long or short, are set aside and the rest is aligned
    again until nothing more is common. Passages that one side repeats may have no
    unique line to align, or be split by another block; their runs show them.
    """
    removed: list[int] = []
    left = list(range(len(later)))
    while True:
        found: list[int] = []
        block: list[int] = []
        previous = (-2, -2)
        pairs = aligned(earlier, [later[p] for p in left])
        for i, j in [*pairs, (-9, -9)]:
            adjacent = j == previous[1] + 1 and i == previous[0] + 1 and left[j] == left[previous[1]] + 1
            if not adjacent:
                if sum(sizes[p] for p in block) >= least:
                    found += block
                block = []
            if j >= 0:
                block.append(left[j])
            previous = (i, j)
        removed += found
        if not pairs:
            return sorted({*removed, *_common_runs(earlier, later, sizes, least, set(removed))})
        gone = {left[j] for _, j in pairs}
        left = [p for p in left if p not in gone]


def _common_runs(earlier: list[int], later: list[int], sizes: list[int], least: int, done: set[int]) -> set[int]:
    """Positions in ``later`` of runs that ``earlier`` has too; none if all common lines are ``done``."""
    if {line for p, line in enumerate(later) if p not in done}.isdisjoint(earlier):
        return set()
    size = dict(zip(later, sizes, strict=True))
    known = {run for _, _, run in runs(earlier, [size.get(line, least) for line in earlier], least)}
    return {p for i, j, run in runs(later, sizes, least) if run in known for p in range(i, j)}


def _runs(least: int) -> Callable:
    """Hashes of the runs of each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "lines", LINES_BYTES)):
            found = [np.unique(hashed([run for _, _, run in runs(lines.values.to_numpy(), sizes.values.to_numpy(), least)]))
                     for lines, sizes in zip(part.column("lines"), part.column("sizes"), strict=True)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("class"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["class", "runs"])
    return find


def _cut(least: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = (part for batch in batches for late in slices(batch, "lines", LINES_BYTES)
                for part in slices(late, "earlier", LINES_BYTES))
        for part in both:
            columns = [part.column(c).to_pylist() for c in ("earlier", "lines", "places", "sizes")]
            gone = [[places[p] for p in common_blocks(earlier, lines, sizes, least)]
                    for earlier, lines, places, sizes in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("class"), pa.array(gone, pa.list_(pa.int32()))], ["class", "gone"])
    return cut


def without_shared_passages(docs: DataFrame, id_col: str, text_col: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with shared passages deleted from all but the earliest document.

    Lines are equal if their words are, whatever white space is between them; a
    passage is a block of lines, blank ones aside. Earlier is the smaller id. Of rows
    that repeat an id with different texts one text takes part, the others stay as
    they are. All columns stay, the text is replaced and ``removed_lines`` counts
    deleted lines.
    A null text stays null; a document that was a copy ends up with an empty text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, print bigint, lines array<bigint>, places array<int>, sizes array<int>"
    listed = stored(rows.where("doc_id is not null and text is not null").withColumn("print", F.xxhash64("text"))
                    .mapInArrow(_lines, schema), "document-lines")
    first = listed.groupBy("doc_id").agg(F.min("print").alias("print"))
    listed = listed.join(first, ["doc_id", "print"], "left_semi").dropDuplicates(["doc_id"])
    later = listed.select(F.col("doc_id").alias("class"), "lines", "places", "sizes")
    found = (later.where(F.aggregate("sizes", F.lit(0), lambda n, size: n + size) >= least_words)
             .select("class", "lines", "sizes").mapInArrow(_runs(least_words), f"class {kind}, runs array<bigint>")
             .select("class", F.explode("runs").alias("run")))
    owners = (found.groupBy("run").agg(F.min("class").alias("owner"), F.max("class").alias("latest"))
              .where("owner <> latest").select("run", "owner"))
    pairs = stored(found.join(owners, "run").where("class <> owner").select("class", "owner").distinct(), "line-partners")
    earlier = listed.select(F.col("doc_id").alias("owner"), F.col("lines").alias("earlier"))
    gone = (pairs.join(later, "class").join(earlier, "owner").select("class", "earlier", "lines", "places", "sizes")
            .mapInArrow(_cut(least_words), f"class {kind}, gone array<int>").where(F.size("gone") > 0)
            .groupBy("class").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("__gone"))
            .join(first.withColumnRenamed("doc_id", "class"), "class"))
    return _apply(docs, id_col, text_col, gone)


def _apply(docs: DataFrame, id_col: str, text_col: str, gone: DataFrame) -> DataFrame:
    gone = gone.select(F.col("class").alias("__class"), F.col("print").alias("__print"), "__gone")
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"),
                                 lambda line, i: ~F.array_contains("__gone", i)), "\n")
    return (docs.join(gone, (docs[id_col] == gone["__class"]) & (F.xxhash64(docs[text_col]) == gone["__print"]), "left")
            .withColumn(text_col, F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("removed_lines", F.coalesce(F.size("__gone"), F.lit(0)))
            .drop("__class", "__print", "__gone"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words or more that earlier ones have."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_shared_passages(docs, "doc_id", "text")
