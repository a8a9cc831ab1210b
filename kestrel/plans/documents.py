"""Document jobs: upload-notice decoding, word counts, summaries, sentiment, entities.

Upload notices carry base64 JSON describing a stored object. Decoding is a
pure column expression, so the same code serves the batch job and the
streaming job. Text jobs read ``stored_docs`` bodies.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.messages import decode_base64_text, keep_object, parse_whole, string_field
from kestrel.operators import text_ops
from kestrel.operators.model_text import model_summaries
from kestrel.session import build_session, fresh_path
from kestrel.sources.tables import read_if_exists, read_table

PDF = "application/pdf"

# Standard base64: groups of four from the 64-letter alphabet, '=' padding at the end only.
STANDARD_BASE64 = r"\A([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Word weights for sentiment scoring.
SENTIMENT_LEXICON = {
    "excellent": 2, "great": 2, "reliable": 1, "pleasant": 1, "helpful": 1,
    "poor": -1, "broken": -1, "delayed": -1, "terrible": -2, "rude": -2,
}

# Names to find in documents, with their type.
GAZETTEER = [
    ("Orla Venn", "person"), ("Tamsin Quell", "person"), ("Brisk Harrow", "person"),
    ("Norvale", "place"), ("Quillbury", "place"), ("Estmarch", "place"),
    ("Tessaro Labs", "organization"), ("Kelvane Group", "organization"),
    ("Marrow & Finch", "organization"),
]

DECODED_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()), T.StructField("message_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("content_type", T.StringType()), T.StructField("generation", T.LongType()),
    T.StructField("uri", T.StringType()),
])


def decode_notices(notices: DataFrame, content_type: str = PDF) -> DataFrame:
    """Decode notifications; accept one content type and build the object URI.

    Rejection reasons, first that applies: 'bad_payload' (null, not
    standard base64, not UTF-8, not a JSON object), 'not_pdf' (content type
    missing or not exactly the accepted one), 'no_object' (bucket or name
    missing).
    """
    data = F.col("message.data")
    text = F.when(data.rlike(STANDARD_BASE64), decode_base64_text(data))
    notices = (notices.withColumn("_p", parse_whole(text))
                      .withColumn("_v", keep_object(F.col("_p"))))
    v = F.col("_v")
    bucket, name = string_field(v, "bucket"), string_field(v, "name")
    ctype = string_field(v, "contentType")
    gen_text = string_field(v, "generation")
    generation = F.when(gen_text.rlike(r"\A[0-9]+\z"), gen_text.try_cast("bigint"))
    reason = (F.when(v.isNull(), F.lit("bad_payload"))
               .when(ctype.isNull() | (ctype != F.lit(content_type)), F.lit("not_pdf"))
               .when(bucket.isNull() | name.isNull(), F.lit("no_object")))
    return notices.select(
        "notice_id", F.col("message.message_id").alias("message_id"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"), bucket.alias("bucket"), name.alias("name"),
        ctype.alias("content_type"), generation.alias("generation"),
        F.when(reason.isNull(), F.concat(F.lit("gs://"), bucket, F.lit("/"), name)).alias("uri"))


def upload_event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode upload notices; rejected ones also go to a dead-letter table."""
    decoded = decode_notices(read_table(spark, root, "upload_notices"))
    (decoded.where(F.col("status") == F.lit("rejected"))
            .write.mode("append").parquet(fresh_path(spark, "notice_dead_letters")))
    return decoded


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines to a folder, replacing it."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines under an explicit schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def notice_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store decoded notices as JSON lines and read them back under their schema."""
    path = fresh_path(spark, "decoded_notices_json")
    write_json_records(decode_notices(read_table(spark, root, "upload_notices")), path)
    return read_json_records(spark, path, DECODED_SCHEMA)


def bodies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_docs").where(F.col("body").isNotNull())


def count_line(word: Column, count: Column) -> Column:
    """The 'word: count' output line."""
    return F.concat(word, F.lit(": "), count.cast("string"))


def word_count_lines(texts: DataFrame, text_col: str) -> DataFrame:
    counts = text_ops.word_counts(texts, text_col)
    return counts.withColumn("line", count_line(F.col("word"), F.col("count")))


def write_word_count_text(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count words of text files and write 'word: count' lines, replacing the folder."""
    out = word_count_lines(spark.read.text(input_path), "value")
    out.select("line").write.mode("overwrite").text(output_path)
    return out


def sorted_word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """Word counts with a 1-based position: count descending, then word."""
    counts = text_ops.word_counts(texts, text_col)
    return text_ops.global_position(counts, [F.desc("count"), F.asc("word")], "position")


def write_sorted_csv(ranked: DataFrame, output_path: str, single_file: bool = False) -> None:
    """Write word,count with a header in position order, replacing the folder."""
    out = ranked.orderBy("position").select("word", "count")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(output_path)


def write_word_count_csv(spark: SparkSession, input_path: str, output_path: str,
                         single_file: bool = False) -> DataFrame:
    """Count words of text files and write them as a CSV, most frequent first."""
    ranked = sorted_word_counts(spark.read.text(input_path), "value")
    write_sorted_csv(ranked, output_path, single_file)
    return ranked


def word_count_text(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every stored body, written as 'word: count' lines."""
    out = word_count_lines(bodies(spark, root), "body")
    out.select("line").write.mode("overwrite").text(fresh_path(spark, "word_count_text"))
    return out


def word_count_sorted_csv(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every stored body with their position, written as CSV."""
    ranked = sorted_word_counts(bodies(spark, root), "body")
    write_sorted_csv(ranked, fresh_path(spark, "word_count_csv"))
    return ranked


def extractive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Three best sentences of each stored document by its own word frequencies."""
    return text_ops.extractive_summary(bodies(spark, root), "object_id", "body", 3)


def document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment score, matches and label per stored document."""
    return text_ops.sentiment(spark, bodies(spark, root), "object_id", "body", SENTIMENT_LEXICON)


def document_entities(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer mentions per stored document and entry."""
    return text_ops.entities(spark, bodies(spark, root), "object_id", "body", GAZETTEER)


class KeywordDetector:
    """A small deterministic detection model: document-type words found in text.

    It stands for the caller-supplied model of :func:`document_annotations`:
    each label's score is its share of the label words found. Content
    without text (an image) raises, which becomes that object's error.
    """

    LABELS = ("invoice", "contract", "report", "letter", "memo")

    def __call__(self, content):
        if content is None:
            raise ValueError("no text content to analyse")
        found = re.findall(r"[^\W]+", content.lower())
        hits = {w: found.count(w) for w in self.LABELS if w in found}
        total = sum(hits.values())
        return [(w, n / total) for w, n in sorted(hits.items())]


def document_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Run a detection model over every stored object; one row per label or error."""
    docs = read_table(spark, root, "stored_docs")
    return text_ops.annotate(docs, "object_id", "body", KeywordDetector)


class LongestWord:
    """A small deterministic model that answers with a text's longest word, the first if several.

    It stands for the caller's model of :func:`model_document_summaries` and fails on blank texts.
    """

    def __call__(self, prompt: str, text: str) -> str:
        return max(re.findall(r"[^ \t\n\r]+", text), key=len)


def model_document_summaries(spark: SparkSession, root: str, model_factory=LongestWord,
                             prompt: str = "Summarize this document.") -> DataFrame:
    """Summaries of all stored PDFs by the caller's model, stored, with an error for each that fails."""
    pdfs = read_table(spark, root, "stored_docs").where(F.col("content_type") == PDF)
    path = fresh_path(spark, "model_summaries")
    model_summaries(pdfs, "object_id", "body", model_factory, prompt).write.parquet(path)
    return spark.read.parquet(path)


def unannounced(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Stored PDFs for which no accepted notice names the same bucket, name and generation."""
    keys = ["bucket", "name", "generation"]
    announced = decode_notices(notices).where(F.col("status") == "accepted").select(*keys).distinct()
    return docs.where(F.col("content_type") == PDF).join(announced, keys, "left_anti")


def backfill_summaries(docs: DataFrame, notices: DataFrame, path: str) -> DataFrame:
    """Summarize unannounced PDFs into the table at ``path``, those that it lacks only."""
    spark = docs.sparkSession
    missed = unannounced(docs, notices)
    done = read_if_exists(spark, path, T.StructType([T.StructField("object_id", docs.schema["object_id"].dataType)]))
    if done is not None:
        missed = missed.join(done, "object_id", "left_anti")
    summaries = text_ops.extractive_summary(missed.where(F.col("body").isNotNull()), "object_id", "body", 3)
    uri = F.concat(F.lit("gs://"), "bucket", F.lit("/"), "name")
    (missed.select("object_id", uri.alias("uri"), "generation")
           .join(summaries.select("object_id", "summary"), "object_id", "left").write.mode("append").parquet(path))
    return spark.read.parquet(path)


def missed_document_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of the stored PDFs whose upload notice was lost, rejected or never sent."""
    return backfill_summaries(read_table(spark, root, "stored_docs"), read_table(spark, root, "upload_notices"),
                              fresh_path(spark, "missed_documents"))


# Result SQL (DuckDB, tables registered as views under their names),
# stating what each job returns.

UPLOAD_EVENT_DECODE_SQL = r"""
WITH d AS (
  SELECT notice_id, message.message_id AS message_id,
         CASE WHEN regexp_full_match(message.data,
                   '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(decode(from_base64(message.data))) END AS txt
  FROM upload_notices),
j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                      AND len(json_keys(txt)) = len(list_distinct(json_keys(txt)))
                 THEN txt END AS obj FROM d),
f AS (
  SELECT notice_id, message_id, obj,
         CASE WHEN json_type(obj, '$.bucket') = 'VARCHAR' THEN obj ->> '$.bucket' END AS bucket,
         CASE WHEN json_type(obj, '$.name') = 'VARCHAR' THEN obj ->> '$.name' END AS name,
         CASE WHEN json_type(obj, '$.contentType') = 'VARCHAR'
              THEN obj ->> '$.contentType' END AS content_type,
         CASE WHEN json_type(obj, '$.generation') = 'VARCHAR'
                   AND regexp_full_match(obj ->> '$.generation', '[0-9]+')
              THEN TRY_CAST(obj ->> '$.generation' AS BIGINT) END AS generation
  FROM j),
r AS (
  SELECT *, CASE WHEN obj IS NULL THEN 'bad_payload'
                 WHEN content_type IS NULL OR content_type <> 'application/pdf' THEN 'not_pdf'
                 WHEN bucket IS NULL OR name IS NULL THEN 'no_object' END AS reason
  FROM f)
SELECT notice_id, message_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason, bucket, name, content_type, generation,
       CASE WHEN reason IS NULL THEN 'gs://' || bucket || '/' || name END AS uri
FROM r
"""

WORD_COUNT_TEXT_SQL = r"""
SELECT word, count(*) AS count, word || ': ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word
      FROM stored_docs WHERE body IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_SORTED_CSV_SQL = r"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS position
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word
            FROM stored_docs WHERE body IS NOT NULL)
      GROUP BY word)
"""

DOCUMENT_SENTIMENT_SQL = r"""
WITH lex(word, weight) AS (VALUES ('excellent', 2), ('great', 2), ('reliable', 1),
     ('pleasant', 1), ('helpful', 1), ('poor', -1), ('broken', -1), ('delayed', -1),
     ('terrible', -2), ('rude', -2)),
w AS (SELECT object_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word
      FROM stored_docs WHERE body IS NOT NULL),
m AS (SELECT object_id, sum(weight) AS score, count(*) AS matches
      FROM w JOIN lex USING (word) GROUP BY object_id)
SELECT d.object_id, CAST(coalesce(m.score, 0) AS BIGINT) AS score,
       coalesce(m.matches, 0) AS matches,
       CASE WHEN coalesce(m.score, 0) > 0 THEN 'positive'
            WHEN coalesce(m.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM stored_docs d LEFT JOIN m USING (object_id) WHERE d.body IS NOT NULL
"""

DOCUMENT_ENTITIES_SQL = r"""
WITH g(entity, entity_type, key, n) AS (VALUES
     ('Orla Venn', 'person', 'orla venn', 2), ('Tamsin Quell', 'person', 'tamsin quell', 2),
     ('Brisk Harrow', 'person', 'brisk harrow', 2), ('Norvale', 'place', 'norvale', 1),
     ('Quillbury', 'place', 'quillbury', 1), ('Estmarch', 'place', 'estmarch', 1),
     ('Tessaro Labs', 'organization', 'tessaro labs', 2),
     ('Kelvane Group', 'organization', 'kelvane group', 2),
     ('Marrow & Finch', 'organization', 'marrow finch', 2)),
t AS (SELECT object_id, regexp_extract_all(lower(body), '[\p{L}\p{N}_]+') AS toks
      FROM stored_docs WHERE body IS NOT NULL),
p AS (SELECT object_id, unnest(toks) AS w, unnest(range(1, len(toks) + 1)) AS i FROM t),
grams AS (SELECT object_id, w AS g1,
                 w || ' ' || lead(w) OVER (PARTITION BY object_id ORDER BY i) AS g2 FROM p)
SELECT grams.object_id, g.entity, g.entity_type, count(*) AS mentions
FROM grams JOIN g ON (g.n = 1 AND g.key = grams.g1) OR (g.n = 2 AND g.key = grams.g2)
GROUP BY grams.object_id, g.entity, g.entity_type
"""


def main(argv: list[str]) -> int:
    """Command line: ``python -m kestrel.plans.documents text|csv INPUT OUTPUT [--single]``."""
    if len(argv) < 3 or argv[0] not in ("text", "csv"):
        print(main.__doc__)
        return 2
    spark = build_session()
    if argv[0] == "text":
        write_word_count_text(spark, argv[1], argv[2])
    else:
        write_word_count_csv(spark, argv[1], argv[2], single_file="--single" in argv)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
