"""SentencePiece encoding and decoding by a forward pass over shared prefixes.

A text is cut into marked words: each run of spaces, written as U+2581, with
the characters behind it. Distinct words are sorted, which makes them the paths
of a trie in depth-first order, and one forward pass walks the trie: the state
of a prefix is the last piece of its best segmentation, and words that begin
alike share the states of their common prefix.

For a byte-pair vocabulary the best segmentation is what merging by rank gives,
and that has a local form. If merging yields the pieces p1 ... pn, then it
yields p1 ... pk on the text they cover, and a sequence is the result of merging
just when each neighbouring pair is. So exactly one piece can end at a prefix:
one that merges to itself and makes a stable pair with the last piece of the
prefix before it. For a unigram vocabulary the state is the best score
(Viterbi), with the same walk.

Characters that no piece holds become byte pieces or, without those, the
unknown piece. Decoding joins the pieces and turns marks into spaces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices
from kestrel.llm.word_codes import WordCodes

MARK = "▁"
SLICE_BYTES = 3 << 20
REMEMBERED = 1 << 18  # pairs of pieces that a worker keeps
STRIDE = 64           # characters between states that are always worked out
NORMAL, UNKNOWN, BYTE, UNIGRAM = 1, 2, 6, 1
NEVER = float("-inf")
# no piece spans a line break, so a word may end there too
WORD = re.compile(f"{MARK}+[^{MARK}\n]*\n?|[^{MARK}\n]+\n?|\n")


class PieceVocabulary:
    """Pieces of a model file whose normalizer leaves text as it is."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models without text normalization are supported")
        pieces = list(proto.pieces)
        if any(MARK in p.piece.lstrip(MARK) for p in pieces if p.type == NORMAL):
            raise ValueError("a piece of this model spans several words")
        if any("\n" in p.piece for p in pieces):
            raise ValueError("a piece of this model spans lines")
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        self.scores = [p.score for p in pieces]
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        self.bytes = [i for i, p in enumerate(pieces) if p.type == BYTE]
        self.lowest = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.raw = [p.piece.replace(MARK, " ").encode() if p.type == NORMAL else b"" for p in pieces]
        for value, i in enumerate(self.bytes):
            self.raw[i] = bytes([value])
        self.raw[self.unknown] = " ⁇ ".encode()
        self.text = {i: p for p, i in self.ids.items()}
        self.stable: dict[int, bool] = {}  # by last << 32 | piece
        self.mergeable = self.ids if self.unigram else {
            p: i for p, i in self.ids.items() if len(self.merged(p)) == 1}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short string by repeated merging of its best-ranked pair."""
        parts = list(text)
        while True:
            best, at = NEVER, -1
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and self.scores[piece] > best:
                    best, at = self.scores[piece], i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, last: int, piece: int) -> bool:
        """Whether merging leaves two neighbouring pieces apart and whole."""
        if len(self.stable) >= REMEMBERED:
            self.stable.clear()
        a, b = self.text[last], self.text[piece]
        known = self.stable[last << 32 | piece] = self.merged(a + b) == [a, b]
        return known

    def fallback(self, character: str) -> list[int]:
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def _last_piece(self, word: str, end: int, last: list[int | None], start: list[int]) -> int:
        """The piece that ends the first ``end`` characters; asks for earlier states as needed."""
        ids, stable, longest = self.mergeable, self.stable, self.longest
        for begin in range(end - longest if end > longest else 0, end):
            piece = ids.get(word[begin:end])
            if piece is not None:
                left = last[begin]
                if left is None:
                    left = self._last_piece(word, begin, last, start)
                fits = left < 0 or stable.get(left << 32 | piece)
                if fits or fits is None and self.fits(left, piece):
                    last[end], start[end] = piece, begin
                    return piece
        last[end], start[end] = -1, end - 1
        return -1

    def _merging(self, word: str, common: int, last: list[int | None], start: list[int], _score: list[float]) -> None:
        """Extend the states of a prefix of ``word`` to all that it needs, by merge rank."""
        last.extend([None] * (len(word) - common))
        start.extend([0] * (len(word) - common))
        for end in range(STRIDE, len(word), STRIDE):  # keeps the recursion shallow
            if last[end] is None:
                self._last_piece(word, end, last, start)
        end = len(word)
        while end:
            if last[end] is None:
                self._last_piece(word, end, last, start)
            end = start[end]

    def _scoring(self, word: str, common: int, last: list[int], start: list[int], score: list[float]) -> None:
        """The same by the greatest sum of piece scores."""
        for end in range(common + 1, len(word) + 1):
            found, at, best = -1, end - 1, score[end - 1] + self.lowest
            for begin in range(max(0, end - self.longest), end):
                piece = self.ids.get(word[begin:end])
                if piece is not None and score[begin] + self.scores[piece] > best:
                    found, at, best = piece, begin, score[begin] + self.scores[piece]
            last.append(found)
            start.append(at)
            score.append(best)

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Piece ids of each distinct marked word."""
        extend = self._scoring if self.unigram else self._merging
        out: dict[str, list[int]] = {}
        # by prefix length: the last piece (-1: none, or a character without one), its start, the score
        last, start, score = [-1], [0], [0.0]
        before = ""
        for word in sorted(words):
            common = len(os.path.commonprefix((before, word)))
            del last[common + 1:], start[common + 1:], score[common + 1:]
            extend(word, common, last, start, score)
            pieces: list[int] = []
            end = len(word)
            while end:
                if last[end] < 0:
                    pieces.extend(reversed(self.fallback(word[end - 1])))
                else:
                    pieces.append(last[end])
                end = start[end]
            pieces.reverse()
            out[word] = pieces
            before = word
        return out

    def marked(self, text: str) -> list[str]:
        """The marked words whose concatenation is the marked text."""
        return WORD.findall(self.prefix + text.replace(" ", MARK)) if text else []

    def decode(self, pieces: list[int]) -> str:
        raw = b"".join(map(self.raw.__getitem__, pieces)).decode("utf-8", "replace")
        return raw[1:] if self.prefix and raw.startswith(" ") else raw


@lru_cache(maxsize=1)
def _kept(model: bytes) -> tuple[PieceVocabulary, WordCodes]:
    """A vocabulary with frequent words, which a worker keeps from task to task; its size is bounded."""
    vocabulary = PieceVocabulary(model)
    return vocabulary, WordCodes(vocabulary.encode_words)


def _codec(model: bytes) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, words = _kept(model)
        raw = pa.array(vocabulary.raw, pa.binary())
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [vocabulary.marked(t or "") for t in part.column("text").to_pylist()]
                words.add(set().union(*texts))
                flat, ends = words.ids(chain.from_iterable(texts))
                ends = ends[np.cumsum([0, *map(len, texts)])]
                joined = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), raw.take(pa.array(flat))), b"").cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                     pa.array(np.diff(ends), pa.int64()),
                     pc.utf8_slice_codeunits(joined, 1) if vocabulary.prefix else joined],
                    ["doc_id", "pieces", "n_pieces", "decoded"])
    return encode


def encode_pieces(docs: DataFrame, id_col: str, text_col: str, model_file: str) -> DataFrame:
    """Piece ids of each whole text, and the text they decode to.

    Returns (doc_id, pieces, n_pieces, decoded), one row for each row of
    ``docs``. ``pieces`` are the ids the model's own library gives. A null or
    empty text has no pieces and decodes to an empty text.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    PieceVocabulary(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_codec(model), f"doc_id {kind}, pieces array<int>, n_pieces long, decoded string")


def piece_model(folder: str | None = None) -> str:
    """The byte-pair model file of a tokenizer folder, ``TOKENIZER_DIR`` by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return encode_pieces(read_table(spark, folder, "documents"), "doc_id", "text", piece_model())
