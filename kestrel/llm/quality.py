"""Text quality by weak supervision: rules vote, their votes are weighed.

Each rule looks at one measure of a text and votes good, bad or not at all.
Nobody says which rules to trust: expectation-maximisation finds for every rule
how often it is right about good and about bad texts, together with the share
of good texts, from the way the rules agree. A text is kept if the resulting
probability that it is good is at least one half. Rules that misfire on a kind
of good text are thus outvoted, where a filter that needs every rule to pass
would drop it.

Everything is a column expression or an aggregate. The texts are read once;
the iterations run over the counts of vote patterns, 3^7 at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, read_table, stored, words

SYMBOLS = "#*$%&|<>"
CAPITALS = r"\p{Lu}{2,}"  # a stretch in capitals
WINDOW = 8  # words
ROUNDS = 12
START = {"right_good": 0.9, "right_bad": 0.9}
START_GOOD = 0.8
DOUBT = 20.0  # pseudo-votes that pull a rule's accuracy towards its start


def _count(text: Column, characters: str) -> Column:
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c))) for c in characters]
    return reduce(add, counts)


def _with_runs(df: DataFrame) -> DataFrame:
    """Add ``runs``: a hash of each run of ``WINDOW`` words in order, from ``hashes`` of the words."""
    df, width = df.withColumn("runs", F.col("hashes")), 1
    while width < WINDOW:  # two neighbouring runs make one of twice the width
        df = df.withColumn("runs", F.transform("runs", _joined(width)))
        width *= 2
    return df.withColumn("runs", F.slice("runs", 1, F.greatest(F.size("runs") - WINDOW + 1, F.lit(0))))


def _joined(width: int) -> Callable[[Column, Column], Column]:
    return lambda run, i: F.xxhash64(run, F.get("runs", i + width))


def _covered(runs: Column) -> Column:
    """Length of the union of all runs whose hash occurs twice, from hashes by position."""
    ranked = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(ranked_runs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ranked_runs, k)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(ranked_runs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    starts = F.transform(F.array(ranked), twice)[0]
    ends = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"), i.alias("last")))
    return ends["words"]


def measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts of words, characters, symbols and repetitions of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    listed = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
              .select("doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines"))
              .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))
    counted = listed.select(
        "doc_id", "hashes", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"), _count(F.col("text"), "!").alias("n_shouts"),
        F.regexp_count("text", F.lit(CAPITALS)).alias("n_capitals"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("hashes")).alias("n_distinct"))
    found_twice = F.size(F.array_distinct("runs")) < F.size("runs")
    return (_with_runs(counted)
            .withColumn("n_repeat_words", F.when(found_twice, _covered(F.col("runs"))).otherwise(0).cast("long"))
            .drop("runs", "hashes"))


def votes() -> dict[str, Column]:
    """Each rule's vote over the measures: 1 good, 0 bad, null abstains.

    Five rules know one fault each and are silent without it. Two take a wider
    view, of how the text looks and of how much it repeats itself, and vote both
    ways; over them the others can be compared.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    symbols, shouts = F.col("n_symbols") / n, F.col("n_shouts") / n
    upper = F.col("n_capitals") / n
    length, variety = F.col("word_chars") / n, F.col("n_distinct") / n
    repeats = F.col("n_repeat_words") / n
    lines = F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0))
    dull = (n >= 20) & (n < 2000) & (variety < 0.15)
    return {
        "symbols": F.when(symbols > 0.15, 0),
        "capitals": F.when(upper > 0.3, 0),
        "shouts": F.when(shouts > 0.15, 0),
        "word_length": F.when((length < 2) | (length > 14), 0),
        "repeated_lines": F.when(lines > 0.4, 0),
        "looks": F.when((symbols > 0.15) | (upper > 0.3) | (shouts > 0.15), 0)
                  .when((symbols < 0.05) & (upper < 0.2) & (shouts < 0.05), 1),
        "repetition": F.when((repeats > 0.3) | dull, 0).when(repeats < 0.1, 1),
    }


def _evidence(rule: str, right_good: float, right_bad: float) -> Column:
    """What a vote adds to the log-odds of a good text."""
    return (F.when(F.col(rule) == 1, log(right_good / (1 - right_bad)))
            .when(F.col(rule) == 0, log((1 - right_good) / right_bad)).otherwise(0.0))


def _chance(share: float, rules: dict[str, dict[str, float]]) -> Column:
    odds = F.lit(log(share / (1 - share)))
    for rule, rates in rules.items():
        odds = odds + _evidence(rule, **rates)
    return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: DataFrame, names: list[str], rounds: int = ROUNDS) -> tuple[float, dict[str, dict[str, float]]]:
    """Share of good texts and each rule's accuracies, by expectation-maximisation.

    ``patterns`` has one column for each rule and the count ``n`` of texts that
    voted so. An empty table leaves the starting values.
    """
    share, rules = START_GOOD, {name: dict(START) for name in names}
    for _ in range(rounds):
        good = F.col("n") * F.col("good")
        bad = F.col("n") * (1 - F.col("good"))
        sums = [F.sum(good).alias("good"), F.sum(bad).alias("bad")]
        for name in names:
            sums += [F.sum(F.when(F.col(name) == 1, good)).alias(f"{name}_right_good"),
                     F.sum(F.when(F.col(name).isNotNull(), good)).alias(f"{name}_good"),
                     F.sum(F.when(F.col(name) == 0, bad)).alias(f"{name}_right_bad"),
                     F.sum(F.when(F.col(name).isNotNull(), bad)).alias(f"{name}_bad")]
        row = patterns.withColumn("good", _chance(share, rules)).agg(*sums).first()
        total = {k: v or 0.0 for k, v in row.asDict().items()}
        share = (total["good"] + DOUBT * START_GOOD) / (total["good"] + total["bad"] + DOUBT)
        rules = {name: {right: (total[f"{name}_{right}"] + DOUBT * START[right]) / (total[f"{name}_{of}"] + DOUBT)
                        for right, of in (("right_good", "good"), ("right_bad", "bad"))} for name in names}
        rules = {name: {k: min(max(v, 0.501), 0.999) for k, v in r.items()} for name, r in rules.items()}
    return share, rules


def judged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Measures, votes' verdict and base rules of each text, one row for each row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30 % of them in repeated runs), kept,
    and good_chance. A null text counts as empty: it has no words and fails.
    """
    rules = votes()
    scored = stored(measures(docs, id_col, text_col).withColumns(rules), "quality-votes")
    patterns = stored(scored.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    share, accuracies = fit_votes(patterns, list(rules))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (scored.withColumn("good_chance", _chance(share, accuracies)).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~failed & (F.col("good_chance") >= 0.5)).alias("kept"), "good_chance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents."""
    return judged(read_table(spark, folder, "documents"), "doc_id", "text")
