"""Summaries by a caller's model against a plain version of the same steps."""

from __future__ import annotations

import re

import pytest

from kestrel.operators.model_text import model_summaries
from kestrel.plans.documents import PDF, LongestWord, model_document_summaries
from kestrel.sources.tables import read_table

# made up for the test
TEXTS = [None, "", "   ", " " * 25, "short text", "a\tbb\nccc dddd eeeee ffffff", "x" * 30, "one " + "y" * 12 + " two three",
         "😀😀😀 " * 8, "same words " * 3, "same words " * 3, "bad luck in a long enough text", "trailing \r\n space          "]


def fussy_model():
    class Fussy:  # a local class travels to the tasks with its code
        """Repeats the first and last word, and fails on texts with the word 'luck'."""

        def __call__(self, prompt, text):
            if "luck" in text:
                raise RuntimeError("no luck")
            return f"{prompt}{text.split(' ')[0]}-{text.split(' ')[-1]}"

    return Fussy


def parts(text, most):
    if len(text) <= most:
        return [text]
    words = [m.span() for m in re.finditer(r"[^ \t\n\r]+", text)]
    if not words:
        return [text[i:i + most] for i in range(0, len(text), most)]
    spans = []
    for start, end in words:
        if spans and end - spans[-1][0] <= most:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return [text[a:b] for a, b in spans]


def plain(text, model, prompt, most):
    if text is None:
        return None
    try:
        answers = [model(prompt, part) for part in parts(text, most)]
        return answers[0] if len(answers) == 1 else model(prompt, "\n".join(answers))
    except Exception:
        return None


@pytest.mark.parametrize("model", [fussy_model(), LongestWord])
@pytest.mark.parametrize("most", [2, 10, 2000])
def test_every_text_has_its_summary_or_error(spark, model, most):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5])], "id long, body string")
    got = model_summaries(rows, "id", "body", model, ">", most).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        assert row.summary == plain(TEXTS[row.id], model(), ">", most)
        assert (row.error is None) == (row.summary is not None) and row.error != ""


def test_an_empty_prompt_and_an_empty_table(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, body string")
    assert {(r.summary, r.error) for r in model_summaries(rows, "id", "body", fussy_model(), "").collect()} == {("", None)}
    assert model_summaries(rows.limit(0), "id", "body", fussy_model(), ">").count() == 0


def test_stored_pdfs(spark, odd):
    pdfs = read_table(spark, odd, "stored_docs").where(f"content_type = '{PDF}'").select("object_id", "body").collect()
    want = sorted((r.object_id, plain(r.body, LongestWord(), "p", 2000) or "") for r in pdfs)
    assert sorted((r.object_id, r.summary or "") for r in model_document_summaries(spark, odd).collect()) == want
