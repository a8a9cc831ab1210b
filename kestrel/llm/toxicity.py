"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic, so tokens are labelled first: words,
and beginnings of words, that occur in toxic documents far more often than in
clean ones mark the tokens of toxic documents. On those tokens a two-state
field (clean, toxic) learns how much each kind of evidence counts and how
states follow each other. Beginnings carry the evidence over to forms of a word
that training never met. How well evidence is supported is a feature too. The
field learns what each is worth, and how much support evidence needs at least, on
a fifth of the labelled texts whose own words were no evidence; then the words of
all labelled texts count.

Forward-backward gives every token's probability of being toxic. A document's
score is the chance that one of its suspect tokens is, and runs of tokens with
at least one half are its toxic spans. Tokens without evidence are all alike
to the field, so a stretch of them is a power of one matrix.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, slices, stored

TRAINING_DOCS = 20_000   # labelled documents that the field learns from, at most
TRAINING_WINDOWS = 6_000  # stretches of text that the field's weights are fitted to, at most
REACH = 10               # tokens on each side of a suspect token in training
LEAST_ODDS = 4.0         # log-odds of evidence that counts
SUPPORTS = (4.0, 6.0, 8.0, 12.0, 16.0)  # log-likelihood ratios against chance to choose the least from
BEGINNINGS = (6, 5, 4)   # characters
FEATURES = 3 + 2 * len(BEGINNINGS)  # a constant, and two for the word and each beginning
TRIAL = 5                # one in so many labelled texts tries out the evidence of the others
STEPS, RATE, DECAY = 400, 0.3, 1e-3
LONGEST_GAP = 64         # after so many tokens without evidence the field has forgotten
SLICE_BYTES = 2 << 20
REMEMBERED = 1 << 16     # words whose evidence a task keeps
COUNTED = 1 << 16        # pieces of evidence that a task counts before it hands them on
TOKEN = re.compile(r"[^\W\d_]+")


def _evidence_of(word: str) -> list[str]:
    """The word and its beginnings, each with its kind in front."""
    return ["0" + word, *(str(k) + word[:n] for k, n in enumerate(BEGINNINGS, 1) if len(word) >= n)]


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts with each piece of evidence, and how many of them are for trial.

    Counts are partial: what a task has counted goes on whenever it has grown large.
    """
    counts: dict[str, list[int]] = {}

    def counted() -> pa.RecordBatch:
        names = ["toxic", "clean", "trial_toxic", "trial_clean"]
        columns = np.array(list(counts.values()), np.int64).reshape(-1, 4).T
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), *map(pa.array, columns)], ["evidence", *names])

    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            for text, toxic, trial in zip(*(part.column(c).to_pylist() for c in ("text", "toxic", "trial")), strict=True):
                for e in {e for w in set(TOKEN.findall((text or "").lower())) for e in _evidence_of(w)}:
                    count = counts.setdefault(e, [0, 0, 0, 0])
                    count[1 - toxic] += 1
                    count[3 - toxic] += trial
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
    yield counted()


class Field:
    """A trained field: log-odds and support of evidence, emission weights and transitions."""

    def __init__(self, evidence: dict[str, tuple[float, float]], weights: np.ndarray, moves: np.ndarray) -> None:
        self.evidence, self.weights, self.moves = evidence, weights, moves
        step = np.exp(moves) * np.exp([0.0, weights[0]])
        self.gaps = [np.eye(2)]
        for _ in range(LONGEST_GAP):
            power = self.gaps[-1] @ step
            self.gaps.append(power / power.sum())
        self.known: dict[str, float] = {}

    def features(self, word: str) -> list[float]:
        """Log-odds and log support of the word and of each of its beginnings."""
        found = [self.evidence.get(e, (0.0, 0.0)) for e in _evidence_of(word)]
        return [x for odds, support in found for x in (odds, log(1 + support))] + [0.0] * (FEATURES - 1 - 2 * len(found))

    def supported(self, least: float) -> Field:
        """The same field with only the evidence of at least this support."""
        return Field({e: x for e, x in self.evidence.items() if x[1] >= least}, self.weights, self.moves)

    def emission(self, word: str) -> float:
        """Log-odds of the toxic state that the word itself brings; 0 without evidence."""
        value = self.known.get(word)
        if value is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            x = self.features(word)
            value = self.known[word] = float(self.weights[0] + np.dot(self.weights[1:], x)) if any(x) else 0.0
        return value

    def marginals(self, suspects: list[tuple[int, float]], length: int) -> list[float]:
        """Probability of the toxic state at each suspect (position, emission)."""
        ahead, state, before = [], np.array([1.0, np.exp(self.weights[0])]), -1
        move = np.exp(self.moves)
        for at, value in suspects:
            gap = at - before - 1
            if before < 0:
                state = np.ones(2) if at == 0 else state @ self.gaps[min(gap - 1, LONGEST_GAP)] @ move
            else:
                state = state @ self.gaps[min(gap, LONGEST_GAP)] @ move
            state = state * np.exp([0.0, min(value, 50.0)])
            state = state / state.sum()
            ahead.append(state)
            before = at
        out, behind, after = [], np.ones(2), length
        for (at, _), state in zip(reversed(suspects), reversed(ahead), strict=True):
            behind = self.gaps[min(after - at - 1, LONGEST_GAP)] @ behind
            both = state * behind
            out.append(float(both[1] / both.sum()))
            value = self.emission_at[at]
            behind = move @ (np.exp([0.0, min(value, 50.0)]) * behind)
            behind = behind / behind.sum()
            after = at
        return out[::-1]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """Score of a text and the (start, end) offsets of its toxic spans."""
        lowered = text.lower()
        words = TOKEN.findall(lowered)
        bad = {w: e for w in set(words) if (e := self.emission(w))}
        if not bad:
            return 0.0, []
        suspects = [(i, bad[w]) for i, w in enumerate(words) if w in bad]
        self.emission_at = dict(suspects)
        chances = self.marginals(suspects, len(words))
        toxic = {i for (i, _), p in zip(suspects, chances, strict=True) if p >= 0.5}
        spans: list[tuple[int, int]] = []
        if toxic:
            last = -2
            # some characters become two in lower case; by place in ``lowered``, where each came from
            place = range(len(text)) if len(lowered) == len(text) else [i for i, c in enumerate(text) for _ in c.lower()]
            for i, match in enumerate(TOKEN.finditer(lowered)):
                if i in toxic:
                    start = spans.pop()[0] if last == i - 1 else place[match.start()]
                    spans.append((start, place[match.end() - 1] + 1))
                    last = i
        return float(1 - np.prod([1 - p for p in chances])), spans


def train_field(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights and transitions of greatest penalized likelihood.

    ``x`` is windows by positions by features, ``y`` the states and ``used``
    which positions exist. Gradient steps on exact forward-backward marginals.
    """
    weights, moves = np.r_[-3.0, np.full(x.shape[2] - 1, 0.5)], np.zeros((2, 2))
    n = max(used.sum(), 1)
    for _ in range(STEPS):
        scores = np.exp(np.clip(np.stack([np.zeros(y.shape), x @ weights], -1), -50, 50))
        scores[~used] = 1.0
        step = np.exp(moves)
        ahead = [scores[:, 0] / scores[:, 0].sum(-1, keepdims=True)]
        for t in range(1, y.shape[1]):
            a = np.where(used[:, t, None], (ahead[-1] @ step) * scores[:, t], ahead[-1])
            ahead.append(a / a.sum(-1, keepdims=True))
        behind, marginal, pair = np.ones((len(y), 2)), np.empty((*y.shape, 2)), np.zeros((2, 2))
        for t in range(y.shape[1] - 1, -1, -1):
            both = ahead[t] * behind
            marginal[:, t] = both / both.sum(-1, keepdims=True)
            if t:
                joint = ahead[t - 1][:, :, None] * step * (scores[:, t] * behind)[:, None, :]
                joint /= joint.sum((1, 2), keepdims=True)
                seen = np.zeros_like(joint)
                seen[np.arange(len(y)), y[:, t - 1], y[:, t]] = 1
                pair += ((seen - joint) * used[:, t, None, None]).sum(0)
                b = np.where(used[:, t, None], (scores[:, t] * behind) @ step.T, behind)
                behind = b / b.sum(-1, keepdims=True)
        wrong = (y - marginal[:, :, 1]) * used
        weights = weights + RATE * (np.einsum("wt,wtf->f", wrong, x) / n * 20 - DECAY * weights)
        moves = moves + RATE * (pair / n * 20 - DECAY * moves)
    return weights, moves


def _strength(toxic: Column, clean: Column, bad: int, fine: int) -> Column:
    """Log-odds of evidence and its support, the log-likelihood ratio against chance; null if too weak."""
    odds = F.log((toxic + 0.5) / bad) - F.log((clean + 0.5) / fine)
    seen = F.greatest(toxic + clean, F.lit(1))
    support = (F.when(toxic > 0, toxic * F.log(toxic / seen * (bad + fine) / bad)).otherwise(0.0)
               + F.when(clean > 0, clean * F.log(clean / seen * (bad + fine) / fine)).otherwise(0.0))
    return F.when((odds >= LEAST_ODDS) & (support >= SUPPORTS[0]), F.struct(odds.alias("odds"), support.alias("support")))


def fit_field(labelled: DataFrame, most_windows: int = TRAINING_WINDOWS) -> Field:
    """Learn from rows (text, toxic 0 or 1); without toxic rows nothing is ever toxic.

    The weights are fitted to ``most_windows`` windows at most, which bounds time and
    memory: the start of a text and the surroundings of its first two suspect words,
    text by text in the order of their hashes. Evidence is counted in all texts.
    """
    labelled = stored(labelled.select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(TRIAL)) == 0).alias("trial")),
                      "labelled-texts")
    totals = Counter({(r["toxic"], r["trial"]): r["count"] for r in labelled.groupBy("toxic", "trial").count().collect()})
    bad, fine = totals[1, False] + 1, totals[0, False] + 1
    toxic, clean, trial_toxic, trial_clean = map(F.col, ("toxic", "clean", "trial_toxic", "trial_clean"))
    found = (labelled.mapInArrow(_count_evidence, "evidence string, toxic long, clean long, trial_toxic long, trial_clean long")
             .groupBy("evidence").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "trial_toxic", "trial_clean")])
             .where("toxic > 0")
             .select("evidence", _strength(toxic, clean, bad + totals[1, True], fine + totals[0, True]).alias("all"),
                     _strength(toxic - trial_toxic, clean - trial_clean, bad, fine).alias("some"))
             .where("all is not null or some is not null")
             .select("evidence", "all.odds", "all.support", F.col("some.odds").alias("some_odds"),
                     F.col("some.support").alias("some_support")).orderBy("evidence").toArrow())
    evidence = lambda part: {e: (odds, support) for e, odds, support in zip(
        *(found.column(c).to_pylist() for c in ("evidence", f"{part}odds", f"{part}support")), strict=True) if odds is not None}
    field = Field(evidence("some_"), np.zeros(FEATURES), np.zeros((2, 2)))
    rows = (labelled.where("trial").withColumn("mark", F.xxhash64("text"))
            .mapInArrow(_windows(field), "mark long, number int, x binary, y binary")
            .orderBy("mark", "number").limit(most_windows).collect())
    if not rows:
        return field
    x = np.stack([np.frombuffer(r["x"], np.float64).reshape(2 * REACH + 1, FEATURES) for r in rows])
    y = np.stack([np.frombuffer(r["y"], np.int64) for r in rows])
    field = Field(field.evidence, *train_field(x, np.maximum(y, 0), y >= 0))
    marked = Counter({(r["least"], r["toxic"]): r["n"] for r in labelled.where("trial").mapInArrow(
        _trial(field), "least double, toxic int, n long").groupBy("least", "toxic").agg(F.sum("n").alias("n")).collect()})
    # the greatest F1 score, and of equal ones the strictest
    best = max(SUPPORTS, key=lambda s: (marked[s, 1] / (marked[s, 1] + marked[s, 0] + totals[1, True] or 1), s))
    return Field(evidence(""), field.weights, field.moves).supported(best)


def _trial(field: Field) -> Callable:
    """How many texts of each label are marked as toxic, for each least support."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = Counter()
            for least in SUPPORTS:  # one after another, as each field remembers words
                strict = field.supported(least)
                for part in slices(batch, "text", SLICE_BYTES):
                    marked.update((least, toxic) for text, toxic in zip(
                        part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True)
                        if strict.tag(text or "")[0] >= 0.5)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in marked], pa.float64()), pa.array([t for _, t in marked], pa.int32()),
                 pa.array(list(marked.values()), pa.int64())], ["least", "toxic", "n"])
    return judge


def _windows(field: Field) -> Callable:
    """Training windows around suspect tokens, and one from the start of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"mark": [], "number": [], "x": [], "y": []}
            for text, toxic, mark in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "mark")), strict=True):
                words = TOKEN.findall((text or "").lower())
                found = {w: x for w in set(words) if any(x := field.features(w))}
                middles = [REACH, *[i for i, w in enumerate(words) if w in found][:2]]
                for number, middle in enumerate(middles if words else []):
                    part = words[max(middle - REACH, 0):middle + REACH + 1]
                    x = np.zeros((2 * REACH + 1, FEATURES))
                    y = np.full(2 * REACH + 1, -1)
                    for i, word in enumerate(part):
                        x[i] = [1.0, *found.get(word, [0.0] * (FEATURES - 1))]
                        y[i] = toxic and word in found
                    rows["mark"].append(mark)
                    rows["number"].append(number)
                    rows["x"].append(x.tobytes())
                    rows["y"].append(y.tobytes())
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("mark", pa.int64()), ("number", pa.int32()), ("x", pa.binary()), ("y", pa.binary())]))
    return cut


def _tagger(field: Field, text_at: int) -> Callable:
    """Score and spans of each row's text, the field of that number in its struct."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field(text_at)
            for part in slices(pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"]), "text", SLICE_BYTES):
                found = [field.tag(text or "") for text in part.column("text").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in s] for _, s in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array([score for score, _ in found], pa.float64()), pa.array(spans, spans_type)],
                    ["row", "score", "spans"])
    return tag


def training_rows(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_DOCS) -> DataFrame:
    """Up to ``most`` labelled documents that are not held out, chosen by id hash.

    Copies of a text count once, or its chance words would look like evidence.
    """
    chosen = (labels.where("toxic in (0, 1)").where(~F.coalesce(held_out, F.lit(False)))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def toxic_scores(docs: DataFrame, field: Field, text_col: str) -> DataFrame:
    """``docs`` with score, predicted and the toxic spans of each whole text.

    A null or empty text, and one without any evidence, has score 0 and no spans.
    Offsets count characters. Columns of these names are replaced, all others stay.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # with the text in it only once
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double, spans array<struct<start:int,end:int>>"
    return rows.mapInArrow(_tagger(field, docs.columns.index(text_col)), schema).select(
        *[F.col("row")[name].alias(name) for name in docs.columns if name not in ("score", "predicted", "spans")],
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def id_remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a field learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(5) == 0
    field = fit_field(training_rows(docs, read_table(spark, folder, "labels"), held_out))
    return toxic_scores(docs.select("doc_id", "text"), field, "text").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "spans")
