"""Language-model scores of documents by context-tree weighting over bytes.

The model learns from the documents that are not held out and gives the log10
probability of every text. Text is coded as its lower-cased words, joined by
single spaces and closed by a line break, so that the probability is that of
the sequence of words and its end. A unigram word model with add-one smoothing
is scored beside it as a base line.

How the work is spread
    1. Documents are packed into blocks of bounded size. A block lists its
       distinct grams (a byte with its context) and words with their training
       counts, dealt into buckets: some subtrees of the context tree, or a
       range of word hashes.
    2. Counts of a bucket are merged over all blocks, first within groups of
       blocks, so no task holds more than distinct entries.
    3. Each group of blocks meets the bucket and gets the log-probability of
       every gram and the count of every word that it asked for.
    4. Each block gathers its answers and sums them up over its documents.

What is gathered grows with the distinct grams and words of the corpus; texts
move once, compressed. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import context_tree as tree
from kestrel.llm.common import read_table, slices, stored

BLOCK_BYTES = 48 << 20   # text in one block
SLICE_BYTES = 4 << 20    # text whose grams are in memory at a time
BLOCKS_PER_GROUP = 256   # blocks that meet one copy of a bucket
SHARDS = 128             # buckets of context subtrees, and as many of words

BLOCK_ROWS = "block string, bucket int, part int, codes binary, counts binary, docs binary"
MERGED = "bucket int, codes binary, counts binary"
END = b"\n"


def _stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Grams of all texts in order, and the number of grams of each text."""
    pad = END * tree.DEPTH
    coded = [b" ".join(t) for t in texts]
    data = np.frombuffer(pad + pad.join(coded) + pad, np.uint8)
    lengths = np.array([len(c) + 1 for c in coded])
    grams = tree.grams_of(data)
    ends = np.cumsum(lengths + tree.DEPTH - 1)  # after the padding behind each text
    keep = np.ones(len(grams), bool)
    for back in range(1, tree.DEPTH):
        keep[ends - back] = False
    return grams[keep], lengths


def _texts(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [(t or b"").lower().split() for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words + [b""], object)[:-1], categorize=False)


def _word_order(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, their first positions, and each word's place among them."""
    return np.unique(_hashes(words), return_index=True, return_inverse=True)


def _shard(grams: np.ndarray) -> np.ndarray:
    """Bucket of each gram: one for all grams of a subtree."""
    return (((grams >> 32) * 40503) >> 7) % SHARDS


def _planes(codes: np.ndarray) -> bytes:
    """Sorted codes with their slowly changing upper halves apart, which compress well."""
    return codes.view(np.uint32).reshape(-1, 2).T.tobytes()


def _codes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint32).reshape(2, -1).T.copy().view(np.uint64).ravel()


def _block_rows(batches: list[pa.RecordBatch]) -> Iterator[dict]:
    """The packed documents of one block and what it asks about."""
    block = uuid.uuid4().hex
    part = int(block[:6], 16)
    seen: list[tuple[np.ndarray, np.ndarray]] = []
    asked: Counter = Counter()
    learned: Counter = Counter()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        for batch in batches:
            writer.write_batch(batch)
            texts = _texts(batch)
            train = ~np.array(batch.column("held_out").to_pylist(), bool)
            for text, learn in zip(texts, train, strict=True):
                (learned if learn else asked).update(text)
            grams, lengths = _stream(texts)
            place, distinct = pd.factorize(grams)
            seen.append((distinct, np.bincount(place, np.repeat(train, lengths), len(distinct))))
    yield {"block": block, "bucket": -1, "part": part, "codes": None, "counts": None,
           "docs": sink.getvalue().to_pybytes()}
    codes, counts = merged(seen)
    shard = _shard(codes)
    for bucket in np.unique(shard).tolist():
        at = shard == bucket
        yield {"block": block, "bucket": bucket, "part": part, "docs": None,
               "codes": _planes(codes[at]), "counts": counts[at].astype(np.uint32).tobytes()}
    words = list((learned | asked).keys())
    hashes, first, _ = _word_order(words)
    counts = np.array([learned[w] for w in words] or [0])[first]
    shard = (hashes % np.uint64(SHARDS)).astype(np.int64)
    for bucket in np.unique(shard).tolist():
        at = shard == bucket
        yield {"block": block, "bucket": SHARDS + bucket, "part": part, "docs": None,
               "codes": _planes(hashes[at]), "counts": counts[at].astype(np.uint32).tobytes()}


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes over all parts with their summed counts."""
    codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([n for _, n in parts]), len(codes))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    size = 0

    def close() -> Iterator[pa.RecordBatch]:
        rows = list(_block_rows(waiting))
        for start in range(0, len(rows), 512):
            yield pa.RecordBatch.from_pylist(rows[start:start + 512], schema=pa.schema([
                ("block", pa.string()), ("bucket", pa.int32()), ("part", pa.int32()),
                ("codes", pa.binary()), ("counts", pa.binary()), ("docs", pa.binary())]))

    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            if waiting and size + part.nbytes > BLOCK_BYTES:
                yield from close()
                waiting, size = [], 0
            # a slice keeps its whole batch alive; copy what is kept
            waiting.append(pa.RecordBatch.from_pydict(part.to_pydict(), schema=part.schema))
            size += part.nbytes
    if waiting:
        yield from close()


def _arrays(table: pa.Table, kind: type) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(_codes(c), np.frombuffer(n, kind)) for c, n in
            zip(table.column("codes").to_pylist(), table.column("counts").to_pylist(), strict=True)]


def _merge_bucket(kind: type) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        """One row with the summed counts of a bucket; entries never learned drop out."""
        codes, counts = merged(_arrays(table, kind))
        known = counts > 0
        return pa.table({"bucket": table.column("bucket")[:1],
                         "codes": pa.array([_planes(codes[known])], pa.binary()),
                         "counts": pa.array([counts[known].astype(np.int64).tobytes()], pa.binary())})
    return merge


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes above need of each subtree: counts and log Pw by decision."""
    for batch in batches:
        for codes, counts in _arrays(batch, np.int64):
            nodes = tree.build(codes.view(np.int64), counts, tree.SPLIT)
            tops = [nodes[tree.SPLIT, bit] for bit in range(tree.SYMBOL_BITS)]
            key = np.concatenate([t.key for t in tops])
            yield pa.RecordBatch.from_pydict({
                "node": ((key >> 16) << 8) | (key & 0xFF),
                "zeros": np.concatenate([t.zeros for t in tops]),
                "ones": np.concatenate([t.ones for t in tops]),
                "below": np.concatenate([t.weighted for t in tops])})


def _answer(upper: dict) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """Log-probabilities of grams, or counts of words, in the order asked."""
        if not asked.num_rows:
            return pa.table({"block": pa.array([], pa.string()), "bucket": pa.array([], pa.int32()),
                             "answers": pa.array([], pa.binary())})
        bucket = asked.column("bucket")[0].as_py()
        parts = [codes for codes, _ in _arrays(asked, np.uint32)]
        wanted = np.unique(np.concatenate(parts))
        codes, counts = (*_arrays(known, np.int64), (wanted[:0], np.array([], np.int64)))[0]
        if bucket >= SHARDS:
            values = np.zeros(len(wanted))
            _, at, of = np.intersect1d(wanted, codes, True, return_indices=True)
            values[at] = counts[of]
        else:
            nodes = tree.build(codes.view(np.int64), counts, tree.SPLIT)
            values = tree.predict({**nodes, **upper}, wanted.view(np.int64))
        kind = np.float64 if bucket >= SHARDS else np.float32
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"),
                         "answers": pa.array([values[np.searchsorted(wanted, p)].astype(kind).tobytes()
                                              for p in parts], pa.binary())})
    return answer


def _in_order(shard: np.ndarray, found: dict[int, bytes], first: int, kind: type) -> np.ndarray:
    """The answers of all buckets, back in the order of the sorted codes."""
    values = np.empty(len(shard), kind)
    for bucket in np.unique(shard).tolist():
        values[shard == bucket] = np.frombuffer(found[first + bucket], kind)
    return values


def _score_block(end_count: int, total: int, distinct: int, id_type: pa.DataType) -> Callable:
    base = np.log10(total + distinct + 1)
    schema = pa.schema([("doc_id", id_type), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        found = dict(zip(answers.column("bucket").to_pylist(), answers.column("answers").to_pylist(), strict=True))
        batches = [b for docs in packed.column("docs").to_pylist() for b in pa.ipc.open_stream(docs)]
        codes: list[np.ndarray] = []
        vocabulary: dict[bytes, int] = {}
        for batch in batches:
            texts = _texts(batch)
            codes.append(pd.unique(_stream(texts)[0]))
            for text in texts:
                vocabulary.update(dict.fromkeys(text, 0))
        distinct_grams = np.unique(np.concatenate(codes))
        chances = _in_order(_shard(distinct_grams), found, 0, np.float32)
        index = pd.Index(distinct_grams)
        hashes, _, place = _word_order(list(vocabulary))
        counts = _in_order((hashes % np.uint64(SHARDS)).astype(np.int64), found, SHARDS, np.float64)
        vocabulary = dict(zip(vocabulary, place.tolist(), strict=True))
        gain = np.log10(counts + 1) - base
        out = []
        for batch in batches:
            texts = _texts(batch)
            grams, lengths = _stream(texts)
            sums = np.add.reduceat(chances[index.get_indexer(grams)].astype(np.float64),
                                   np.cumsum(lengths) - lengths)
            n_words = np.array([len(t) for t in texts])
            at = np.fromiter((vocabulary[w] for t in texts for w in t), np.int64, n_words.sum())
            doc = np.repeat(np.arange(len(texts)), n_words)
            known = np.bincount(doc, counts[at] > 0, len(texts)).astype(np.int64) + (end_count > 0)
            plain = np.bincount(doc, gain[at], len(texts)) + np.log10(end_count + 1) - base
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(n_words + 1),
                 pa.array(known), pa.array(plain), pa.array(sums)], schema=schema))
        return pa.Table.from_batches(out, schema=schema)
    return score


def context_tree_scores(docs: DataFrame, id_col: str, text_col: str, held_out) -> DataFrame:
    """Log10 probability of every text under a model of those not held out.

    ``held_out`` is a condition on the rows of ``docs``; null counts as false.
    Returns one row per row of ``docs`` (repeated rows included): ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram model) and
    ``score``. A null text counts as empty and has just its end. An empty table
    gives no rows; with no training rows all bits have probability 1/2.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(rows.mapInArrow(_pack_blocks, BLOCK_ROWS), "corpus-blocks")
    n_docs, n_blocks = rows.where(~F.col("held_out")).count(), blocks.where("bucket = -1").count()
    groups = -(-n_blocks // BLOCKS_PER_GROUP) or 1
    asked = (blocks.where("bucket >= 0").select("block", "bucket", "codes", "counts",
                                                (F.col("part") % groups).alias("part")))
    known = stored(asked.groupBy("bucket", "part").applyInArrow(_merge_bucket(np.uint32), MERGED)
                   .groupBy("bucket").applyInArrow(_merge_bucket(np.int64), MERGED), "corpus-counts")
    words = known.where(F.col("bucket") >= SHARDS)
    distinct = words.agg(F.sum(F.length("codes") / 8)).first()[0] or 0
    tokens = words.mapInArrow(_count_total, "n long").agg(F.sum("n")).first()[0] or 0
    # at most 257 x 255 rows: the decisions below each single context byte
    sums = (known.where(F.col("bucket") < SHARDS)
            .mapInArrow(_subtree_sums, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toPandas())
    upper = tree.upper_nodes(sums.iloc[:, 0].to_numpy(np.int64), *(sums.iloc[:, i].to_numpy(float) for i in (1, 2, 3)))
    copies = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    answers = (asked.groupBy("bucket", "part").cogroup(copies.groupBy("bucket", "part"))
               .applyInArrow(_answer(upper), "block string, bucket int, answers binary"))
    total = int(tokens) + n_docs
    id_type = rows.schema["doc_id"].dataType
    scored = (blocks.where("bucket = -1").select("block", "docs").groupBy("block")
              .cogroup(answers.groupBy("block"))
              .applyInArrow(_score_block(n_docs, total, int(distinct) + (n_docs > 0), _arrow(id_type)),
                            f"doc_id {id_type.simpleString()}, held_out boolean, n_tokens long, "
                            "n_known long, base_score double, score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _count_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [int(np.frombuffer(c, np.int64).sum())
                                                for c in batch.column("counts").to_pylist()]})


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them by id hash."""
    docs = read_table(spark, folder, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return context_tree_scores(docs, "doc_id", "text", remainder == 2)
