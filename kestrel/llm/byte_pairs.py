"""Byte-level BPE encoding by backtracking, and decoding by an offset table.

A text is cut into words by the vocabulary's usual pattern. In a word, the
encoder takes the longest token that starts at the current byte; an
Aho-Corasick automaton over the reversed tokens finds these for all bytes in one
pass. Tokens may only follow each other if merging their bytes by rank yields
just these two; the answers form a table of compatible pairs. If the longest
token does not go with the one before it, the next shorter one is tried, and if
none does, the one before is taken back. Merging leaves exactly one sequence
whose neighbours are all compatible, so that is the exact result, and as no
position is tried again after it failed, time grows with the length of the word.

Decoding looks up where each token's bytes lie in one buffer and copies them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices
from kestrel.llm.word_codes import WordCodes

SLICE_BYTES = 4 << 20
REMEMBERED = 1 << 18  # compatible and other pairs that a worker keeps
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
OTHER = "�"  # neither a letter, a number nor white space
# visible characters of Latin-1 stand for their own byte, the other bytes for U+0100 onwards
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
ALPHABET = {**{chr(b): b for b in VISIBLE},
            **{chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}}


def unknown_letters(tokenizer) -> str:
    """Letters and numbers of the pattern's Unicode version that the tokenizer's older one lacks."""
    import regex

    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    lacking = []
    for probe, kind in (("a", r"\p{L}"), ("1", r"\p{N}")):
        members = regex.findall(kind, text)
        joined = "\n".join(probe + c for c in members)
        found = {joined[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(joined)}
        lacking += [c for c in members if probe + c not in found]
    return "".join(lacking)


class ByteVocabulary:
    """Tokens of a byte-level tokenizer definition, as strings with one character for each byte."""

    def __init__(self, definition: str, lacking: str = "") -> None:
        import ahocorasick
        import regex

        parts = json.loads(definition)
        model, cut = parts["model"], parts["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
                or not cut.get("use_regex", True) or parts["normalizer"] or model.get("ignore_merges")):
            raise ValueError("only byte-level BPE without normalization is supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words, self.lacking = regex.compile(PATTERN), frozenset(lacking)
        self.newer = str.maketrans(dict.fromkeys(lacking, OTHER))

        plain = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.text = {i: "".join(chr(ALPHABET[c]) for c in t) for t, i in plain.items()}
        size = max([*self.text, *self.special.values()]) + 1
        raw = [b""] * size
        for i, token in self.text.items():
            raw[i] = token.encode("latin-1")
        for token, i in self.special.items():
            raw[i] = token.encode()
        self.raw, self.sizes = pa.array(raw, pa.binary()), list(map(len, raw))

        # by token: the rank of the merge that makes it, and its two halves
        self.rank, self.halves = [-1] * size, [(0, 0)] * size
        self.merges: dict[int, int] = {}  # rank by left << 32 | right
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made, a, b = plain[left + right], plain[left], plain[right]
            self.merges[a << 32 | b] = self.rank[made] = rank
            self.halves[made] = (a, b)
        self.pairs: dict[int, bool] = {}
        # strings that merging leaves as one token
        self.ids = {t: i for i, t in self.text.items()
                    if self.rank[i] < 0 or self._apart(*self.halves[i], self.rank[i])}
        self.shorter = [-1] * size
        self.longest = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.longest.add_word(token[::-1], i)
            self.shorter[i] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1)
        self.longest.make_automaton()

    def _apart(self, left: int, right: int, joined: int | None = None) -> bool:
        """Whether no merge crosses the border of two neighbouring tokens before they are whole.

        Goes back in time: undoes the later of the two tokens at the border and looks
        whether the pair that stood there would have merged first. With ``joined``, the
        two tokens themselves merge at that rank.
        """
        left_ends = right_ends = len(self.halves) if joined is None else joined
        first = joined is not None
        while True:
            merge = self.merges.get(left << 32 | right)
            # of equal merges the left one comes first
            if merge is not None and not first and merge < left_ends and merge <= right_ends:
                return False
            first = False
            if self.rank[left] < 0 and self.rank[right] < 0:
                return True
            if self.rank[left] > self.rank[right]:
                left_ends, left = self.rank[left], self.halves[left][1]
            else:
                right_ends, right = self.rank[right], self.halves[right][0]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens yields the two again."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left << 32 | right] = self._apart(left, right)
        return fits

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given with one character for each byte."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        pairs, sizes, n = self.pairs, self.sizes, len(word)
        # by the bytes behind its start: matches come longest first, and the last entry stays
        longest = dict(list(self.longest.iter(word[::-1]))[::-1])
        out: list[int] = []
        failed: set[int] = set()
        at, token, before = 0, longest[n - 1], -1
        while at < n:
            if token < 0:  # nothing goes on from here
                failed.add(at)
                token = out.pop()
                before = out[-1] if out else -1
                at -= sizes[token]
            else:
                end = at + sizes[token]
                if end not in failed:
                    fits = before < 0 or pairs.get(before << 32 | token)
                    if fits or fits is None and self.compatible(before, token):
                        out.append(token)
                        at, before, token = end, token, longest.get(n - 1 - end, -1)
                        continue
            token = self.shorter[token]
        return out

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        return {w: [self.special[w]] if w in self.special else self.encode(w.encode().decode("latin-1")) for w in words}

    def cut(self, text: str) -> list[str]:
        """Words and special tokens of a text, which they make up end to end."""
        if self.special and self.specials.search(text):
            return [w for i, part in enumerate(self.specials.split(text)) for w in ([part] if i % 2 else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        if text.isascii() or self.lacking.isdisjoint(text):
            return self.words.findall(text)
        return [text[m.start():m.end()] for m in self.words.finditer(text.translate(self.newer))]

    def decode(self, ids: pa.Array, ends: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of ids, given where the runs end."""
        joined = self.raw.take(ids)
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:]
        borders = pa.array(offsets[ends].astype(np.int32) if len(ids) else np.zeros(len(ends), np.int32))
        data = joined.buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, borders.buffers()[1], data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that end inside a character
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _vocabulary(definition: str, lacking: str) -> tuple[ByteVocabulary, WordCodes]:
    """Kept from task to task, as it takes a moment to build; its size is bounded."""
    vocabulary = ByteVocabulary(definition, lacking)
    return vocabulary, WordCodes(vocabulary.encode_words)


def _encoder(definition: str, lacking: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, codes = _vocabulary(definition, lacking)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [vocabulary.cut(t or "") for t in part.column("text").to_pylist()]
                codes.add(set().union(*texts))
                flat, ends = codes.ids(chain.from_iterable(texts))
                ends = ends[np.cumsum([0, *map(len, texts)])]
                ids = pa.array(flat, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
                     pa.array(np.diff(ends), pa.int64()), vocabulary.decode(ids, ends)],
                    ["doc_id", "ids", "n_tokens", "decoded"])
    return encode


def encode_bytes(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    """Token ids of each whole text, and the text they decode to.

    Returns (doc_id, ids, n_tokens, decoded), one row for each row of ``docs``.
    ``tokenizer_file`` is a byte-level BPE definition in JSON. Ids are those of the
    tokenizer's own library without begin and end tokens; special strings inside a
    text become their special tokens. A null or empty text has no tokens and
    decodes to an empty text.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    lacking = unknown_letters(Tokenizer.from_str(definition))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_encoder(definition, lacking), f"doc_id {kind}, ids array<int>, n_tokens long, decoded string")


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' token ids, and of the texts decoded from them.

    Uses the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    coded = encode_bytes(read_table(spark, folder, "documents"), "doc_id", "text",
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
