"""Exact token counts under a byte-pair vocabulary with word ends.

Most words of a text are single tokens. Which ones is settled once, before any
text is read: every vocabulary string that stands for a whole word is encoded
alone, and those that come out as one token enter a table. A word found there
counts as one without being merged; only the rest goes through the tokenizer,
once for each distinct word of a batch.

This needs a tokenizer that never joins text across white space, such as one
that splits by words first and marks their ends.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices

WORD_END = "</w>"
SLICE_BYTES = 8 << 20
REMEMBERED = 1 << 19  # distinct merged words that a task keeps
CONTEXT_LIMIT = 2048


def whole_tokens(tokenizer, vocabulary: dict[str, int]) -> frozenset[str]:
    """Lower-case words that the tokenizer is shown to encode alone as one token."""
    likely = [t.removesuffix(WORD_END) for t in vocabulary if t.endswith(WORD_END)]
    likely = [w for w in likely if re.fullmatch("[!-~]+", w)]
    coded = tokenizer.encode_batch_fast(likely, add_special_tokens=False)
    return frozenset(w for w, e in zip(likely, coded, strict=True) if len(e.ids) == 1)


def _counter(definition: str, whole: frozenset[str], limit: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = dict.fromkeys(whole, 1)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                # bytes.split() takes white space of ASCII only, str.split() would take more
                split = [t.encode().split() for t in texts]
                new = [w.decode() for w in set().union(*split)]
                new = [w for w in new if w not in known]
                if len(known) > REMEMBERED:
                    known = dict.fromkeys(whole, 1)
                    new = [w for w in {w.decode() for t in split for w in t} if w not in known]
                for start in range(0, len(new), 4096):
                    words = new[start:start + 4096]
                    lowered = [w.lower() if w.isascii() else w for w in words]
                    # as written, for special strings are only special in their own case
                    merge = [w for w, low in zip(words, lowered, strict=True) if low not in whole]
                    sizes = iter([len(e.ids) for e in tokenizer.encode_batch_fast(merge, add_special_tokens=False)])
                    known.update((w, 1 if low in whole else next(sizes)) for w, low in zip(words, lowered, strict=True))
                counts = [sum(map(known.__getitem__, t.split())) if t.isascii() and not _SEPARATORS.search(t)
                          else sum(known[w.decode()] for w in s) for t, s in zip(texts, split, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([c > limit for c in counts], pa.bool_())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return count


_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split() alone


def token_counts(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str,
                 limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Tokens of each whole text: (doc_id, n_bytes, n_tokens, over_limit).

    ``tokenizer_file`` is a tokenizer definition in JSON. Counts are those of the
    library without begin, end or padding tokens; special strings inside a text
    count as the library takes them. A null text counts as empty and has none.
    One row for each row of ``docs``.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = whole_tokens(Tokenizer.from_str(definition), json.loads(definition)["model"]["vocab"])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_counter(definition, whole, limit),
                           f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the word-end vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, folder, "documents"), "doc_id", "text",
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
