"""JSON Lines transcripts: scanning, profiling and writing.

A transcript is one file of ``{"t", "text"}`` lines per session, stored under a
``session_id=<id>`` folder. Files are read as ``(path, line_no, line)`` rows, so
the same scan serves files on disk and tables that already hold their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.jsonvals import is_json, json_object, starts_object
from questlog.functions.text import strip_space
from questlog.functions.timecodes import offset_to_seconds
from questlog.operators.ordering import last_before, running_count


# A byte-order mark that some editors put at the start of a file.
_LEADING_BOM = r"^\x{FEFF}"


def session_of_path(path: Column) -> Column:
    """The folder name after ``session_id=``, up to the next ``/``; null when absent."""
    found = F.regexp_extract(path, r"session_id=([^/]*)", 1)
    return F.when(path.contains("session_id="), found)


def _unescaped(path: Column) -> Column:
    """``path`` with its percent signs and digits turned back into characters."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def read_transcript_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, line_no, line)`` rows of JSON Lines files under ``path``.

    Lines end at LF only. Large files are read in splits by several tasks: lines are
    numbered in reading order within their split, then on from the splits before it.
    A byte-order mark at the start of a file is not part of its first line.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_read"),
        F.col("value").alias("line"),
    )
    numbered = running_count(lines, "_file", ["_split"], "_read", "line_no")
    return numbered.select(_unescaped(F.col("_file")).alias("path"), "line_no", "line")


def _classified_lines(lines: DataFrame) -> DataFrame:
    cleaned = strip_space(F.regexp_replace(F.col("line"), _LEADING_BOM, ""))
    text = F.regexp_replace(F.col("line"), _LEADING_BOM, "")
    return lines.select(
        "*",
        session_of_path(F.col("path")).alias("session_id"),
        (cleaned == "").alias("_blank"),
        F.when(starts_object(text) & is_json(text), json_object(text, ["t", "text"])).alias("_obj"),
    )


def transcript_scan(lines: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Utterances of transcript lines in file and line order, one session per folder.

    Blank lines (nothing left after a leading BOM and surrounding whitespace) are
    skipped. Other lines that are not one JSON object are rejects. ``seq`` numbers
    a session's utterances from 1 across its files in path order. ``t`` and
    ``text`` follow the JSON string rule; text is not trimmed and repeats are kept.
    With ``with_rejects`` the result is ``(utterances, rejects)``.
    """
    classified = _classified_lines(lines)
    ok = F.col("_obj").isNotNull()
    numbered = running_count(classified, "session_id", ["path"], "line_no", "seq", flag=ok)
    utterances = numbered.filter(ok).select(
        "session_id",
        "seq",
        "path",
        "line_no",
        F.col("_obj.t").alias("t"),
        F.col("_obj.text").alias("text"),
    )
    if not with_rejects:
        return utterances
    rejects = classified.filter(~F.col("_blank") & ~ok).select(
        "session_id", "path", "line_no", "line", F.lit("not_json_object").alias("reason")
    )
    return utterances, rejects


def transcript_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines, blanks, rejects, repeated lines, backward times, overlong texts."""
    classified = _classified_lines(lines)
    obj = F.col("_obj")
    seconds = offset_to_seconds(obj["t"])
    staged = classified.withColumn("_s", F.when(obj.isNotNull(), seconds)).withColumn(
        "_len", F.when(obj.isNotNull(), F.length(obj["text"]))
    )
    staged = last_before(staged, "path", [], "line_no", F.col("line"), "_prev_line")
    staged = last_before(staged, "path", [], "line_no", F.col("_s"), "_prev_s")
    return staged.groupBy("path").agg(
        F.first("session_id").alias("session_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank"),
        F.count(F.when(~F.col("_blank") & obj.isNull(), 1)).alias("rejected"),
        F.count(F.when(~F.col("_blank") & (F.col("line") == F.col("_prev_line")), 1)).alias("repeats"),
        F.count(F.when(F.col("_s") < F.col("_prev_s"), 1)).alias("backwards"),
        F.count(F.when(F.col("_len") > 60, 1)).alias("over_60"),
    )


def transcript_write(
    utterances: DataFrame, path: str, order: str = "seq", *, files: Sequence[str] = ("session_id",)
) -> None:
    """Write ``{t, text}`` JSON Lines in ``order``, replacing earlier output.

    Rows that agree in the ``files`` columns make one file, in folders named after
    them: one file per session by default, under ``session_id=<id>``. Nulls are written
    out, non-ASCII is left unescaped, and the text is UTF-8.
    """
    (
        utterances.select(*files, order, "t", "text")
        .repartition(*files)
        .sortWithinPartitions(*files, order)
        .drop(order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .partitionBy(*files)
        .json(path)
    )


def read_written_transcripts(spark: SparkSession, path: str) -> DataFrame:
    """Read back files written by ``transcript_write`` as ``(session_id, line_no, t, text)``."""
    lines = read_transcript_files(spark, path)
    written = lines.withColumn("_obj", json_object(F.col("line"), ["t", "text"]))
    return written.select(
        # Folder names escape characters of their own, such as colons.
        _unescaped(session_of_path(F.col("path"))).alias("session_id"),
        "line_no",
        F.col("_obj.t").alias("t"),
        F.col("_obj.text").alias("text"),
    )


# Reference SQL (DuckDB, tables registered as views by name) ---------------------

# Unicode whitespace as Java's (?U)\s sees it, for RE2.
_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT path, line_no, line, regexp_replace(line, '^\\x{{FEFF}}', '') AS body,
         CASE WHEN contains(path, 'session_id=') THEN regexp_extract(path, 'session_id=([^/]*)', 1) END AS session_id
  FROM transcript_lines
), c AS (
  SELECT *, regexp_replace(body, '^{_SPACE}+|{_SPACE}+$', '', 'g') = '' AS blank,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS obj
  FROM l
)
"""

# Utterances of the stored transcript lines, numbered per session in path and line order.
SCANNED_UTTERANCES_SQL = _CLASSIFIED_LINES_SQL + """
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY path, line_no) AS seq,
       path, line_no, obj->>'t' AS t, obj->>'text' AS text
FROM c WHERE obj IS NOT NULL
"""


def _seconds(column: str) -> str:
    from questlog.operators.messages import seconds_sql

    return seconds_sql(column)


# Per transcript file: lines, blanks, rejects, repeats, backward times, long texts.
TRANSCRIPT_PROFILE_SQL = _CLASSIFIED_LINES_SQL + f"""
, p AS (
  SELECT *, lag(line) OVER (PARTITION BY path ORDER BY line_no) AS previous_line,
         CASE WHEN obj IS NOT NULL THEN {_seconds("obj->>'t'")} END AS s
  FROM c
), q AS (
  SELECT *, last_value(s IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_s
  FROM p
)
SELECT path, first(session_id) AS session_id, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND obj IS NULL) AS rejected,
       count(*) FILTER (WHERE NOT blank AND line = previous_line) AS repeats,
       count(*) FILTER (WHERE s < previous_s) AS backwards,
       count(*) FILTER (WHERE obj IS NOT NULL AND length(obj->>'text') > 60) AS over_60
FROM q GROUP BY path
"""

# Scanned utterances as written and read back: one line per utterance in seq order.
WRITTEN_TRANSCRIPTS_SQL = _CLASSIFIED_LINES_SQL + """
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY path, line_no) AS line_no,
       obj->>'t' AS t, obj->>'text' AS text
FROM c WHERE obj IS NOT NULL
"""
