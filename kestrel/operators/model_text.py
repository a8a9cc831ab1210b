"""Summaries by a caller's model, with long texts given to it in parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_CHARACTERS = 2000
WORD = r"[^ \t\n\r]"

Model = Callable[[str, str], str]  # from a prompt and a text to an answer


def text_parts(text: Column, most: int = PART_CHARACTERS) -> Column:
    """A text in parts of at most ``most`` characters (2 or more), cut only between words.

    A text that fits is its own part, as is a longer word. White space between
    parts goes; a blank text has blank parts.
    """
    # as many words as fit, or else the one word that does not
    fitting = rf"(?s){WORD}(?:.{{0,{most - 2}}}{WORD})?(?!{WORD})|{WORD}+"
    return (F.when(F.char_length(text) <= most, F.array(text))
            .when(text.rlike(WORD), F.regexp_extract_all(text, F.lit(fitting), F.lit(0)))
            .otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{most}}}"), F.lit(0))))


def ask(df: DataFrame, text_col: str, model_factory: Callable[[], Model], prompt: str) -> DataFrame:
    """Replace ``text_col`` by the model's ``answer`` to it and an ``error`` if it failed.

    ``model_factory()`` builds the model once per task. Rows with a null text are not
    asked about; both columns are null for them.
    """
    kept = df.drop(text_col)
    names = kept.columns

    def answered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def one(text: str | None) -> tuple[str | None, str | None]:
            if text is None:
                return None, None
            try:
                answer = model(prompt, text)
                if answer is None:
                    raise ValueError("the model gave no answer")
                return str(answer), None
            except Exception as problem:
                return None, f"{type(problem).__name__}: {problem}"

        for rows in batches:
            results = [one(text) for text in rows[text_col]]
            yield rows[names].assign(answer=pd.Series([a for a, _ in results], rows.index, object),
                                     error=pd.Series([e for _, e in results], rows.index, object))

    schema = kept.withColumn("answer", F.lit(None).cast("string")).withColumn("error", F.lit(None).cast("string")).schema
    return df.mapInPandas(answered, schema)


def model_summaries(df: DataFrame, id_col: str, text_col: str, model_factory: Callable[[], Model], prompt: str,
                    most: int = PART_CHARACTERS) -> DataFrame:
    """A summary of each text by the caller's model: (id, summary, error), one row per row.

    A text over ``most`` characters goes to the model in parts, which are spread over
    the tasks; their answers, joined by line breaks, go to it once more. Equal texts are
    summarized once. A null text and a failure of the model give an error and no
    summary, and leave other texts alone. An empty prompt asks for nothing: every
    summary is empty.
    """
    if not prompt:
        return df.select(id_col, F.lit("").alias("summary"), F.lit(None).cast("string").alias("error"))
    rows = df.select(id_col, F.sha2(F.col(text_col), 256).alias("_text_key"), F.col(text_col).alias("_text"))
    parts = (rows.where(F.col("_text").isNotNull()).dropDuplicates(["_text_key"])
             .select("_text_key", F.posexplode(text_parts(F.col("_text"), most)).alias("_part", "_text"))
             .repartition("_text_key", "_part"))
    answers = (ask(parts, "_text", model_factory, prompt).groupBy("_text_key")
               .agg(F.count("*").alias("_parts"),
                    F.array_sort(F.collect_list(F.struct("_part", "answer"))).alias("_answers"),
                    F.min(F.when(F.col("error").isNotNull(), F.struct("_part", "error")))["error"].alias("_part_error")))
    joined = F.array_join(F.transform("_answers", lambda a: a["answer"]), "\n")
    again = (F.col("_parts") > 1) & F.col("_part_error").isNull()
    whole = answers.select("_text_key", "_part_error", F.when(F.col("_parts") == 1, F.col("_answers")[0]["answer"]).alias("_only"),
                           F.when(again, joined).alias("_text"))
    summaries = ask(whole, "_text", model_factory, prompt).select(
        "_text_key", F.coalesce("_only", "answer").alias("summary"), F.coalesce("_part_error", "error").alias("error"))
    return (rows.drop("_text").join(summaries, "_text_key", "left")
            .select(id_col, "summary", F.when(F.col("_text_key").isNull(), "the document has no text")
                    .otherwise(F.col("error")).alias("error")))
