"""From recogniser segments to timed utterances, and clipping to a time span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.text import strip_space
from questlog.functions.timecodes import offset_to_seconds, seconds_to_offset

# Open ends of a clip: the start of the recording, and the largest HH:MM:SS of two-digit hours.
CLIP_START_DEFAULT = "00:00:00"
CLIP_END_DEFAULT = "99:59:59"


def segment_offsets(transcribed: DataFrame) -> DataFrame:
    """One row per segment: its 1-based ``position`` in the array, ``start`` and ``t``."""
    rows = transcribed.filter(F.col("segments").isNotNull()).select(
        "path", F.posexplode("segments").alias("_i", "_seg")
    )
    return rows.select(
        "path",
        (F.col("_i") + 1).cast("bigint").alias("position"),
        F.col("_seg.start").alias("start"),
        seconds_to_offset(F.col("_seg.start")).alias("t"),
    )


def media_session(path) -> F.Column:
    """The folder after ``/media/`` in a media path."""
    return F.regexp_extract(path, r"/media/([^/]+)", 1)


def segments_to_utterances(transcribed: DataFrame) -> DataFrame:
    """Timed utterances of recogniser segments: text stripped of surrounding Unicode
    whitespace, empty ones dropped, ``t`` formatted from the start, ``position`` the
    1-based index among kept segments. Only the start time survives."""
    kept = F.filter(
        F.transform("segments", lambda s: F.struct(s["start"].alias("start"), strip_space(s["text"]).alias("text"))),
        lambda s: s["text"].isNotNull() & (s["text"] != ""),
    )
    rows = transcribed.filter(F.col("segments").isNotNull()).select("path", F.posexplode(kept).alias("_i", "_seg"))
    return rows.select(
        "path",
        (F.col("_i") + 1).cast("bigint").alias("position"),
        media_session(F.col("path")).alias("session_id"),
        F.col("_seg.start").alias("start"),
        seconds_to_offset(F.col("_seg.start")).alias("t"),
        F.col("_seg.text").alias("text"),
    )


def clip_bounds(requests: DataFrame) -> DataFrame:
    """Add ``start_s`` and ``end_s`` from ``clip_start`` and ``clip_end``; empty or
    null ends take the defaults, and ``bad_bound`` flags an unparseable one."""
    def bound(col, default):
        given = F.col(col).isNotNull() & (F.col(col) != "")
        value = F.when(given, offset_to_seconds(F.col(col))).otherwise(offset_to_seconds(F.lit(default)))
        return value, given & value.isNull()

    start, bad_start = bound("clip_start", CLIP_START_DEFAULT)
    end, bad_end = bound("clip_end", CLIP_END_DEFAULT)
    return requests.withColumn("start_s", start).withColumn("end_s", end).withColumn("bad_bound", bad_start | bad_end)


def clip_range(utterances: DataFrame, requests: DataFrame, rebase: bool = True) -> DataFrame:
    """Utterances of each request's recording that start inside its span,
    ``start_s <= start < end_s``, with ``t`` rebased to the clip start by default.

    ``requests`` has ``request_id``, ``source`` (a media path), ``clip_start`` and
    ``clip_end``. A request with an unparseable bound gives no rows.
    """
    bounded = clip_bounds(requests).filter(~F.col("bad_bound"))
    joined = utterances.join(
        bounded.select("request_id", F.col("source").alias("path"), "start_s", "end_s"), "path"
    )
    inside = (F.col("start") >= F.col("start_s")) & (F.col("start") < F.col("end_s"))
    t = seconds_to_offset(F.col("start") - F.col("start_s")) if rebase else F.col("t")
    return joined.filter(inside).select("request_id", "path", "position", "start", t.alias("t"), "text")


# Reference SQL (DuckDB, tables registered as views by name) ---------------------

_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _hms(column: str) -> str:
    return (
        f"CASE WHEN {column} IS NOT NULL THEN printf('%02d:%02d:%02d', trunc({column})::BIGINT // 3600, "
        f"(trunc({column})::BIGINT % 3600) // 60, trunc({column})::BIGINT % 60) END"
    )


# Every segment of every recording whose stored recogniser output parses.
_SEGMENTS_SQL = """
WITH r AS (SELECT path, try(decode(content)) AS txt FROM recordings),
d AS (
  SELECT path, txt::JSON AS doc FROM r
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
    AND json_type(txt::JSON, '$.segments') = 'ARRAY'
),
s AS (
  SELECT path, unnest(json_extract(doc, '$.segments[*]')) AS seg,
         unnest(range(1, json_array_length(doc, '$.segments')::BIGINT + 1)) AS position
  FROM d
),
segments AS (
  SELECT path, position,
         CASE WHEN json_type(seg->'start') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (seg->>'start')::DOUBLE END AS start,
         CASE WHEN json_type(seg->'text') = 'VARCHAR' THEN seg->>'text' END AS text
  FROM s
)"""

# Every segment's start formatted as HH:MM:SS.
SEGMENT_OFFSETS_SQL = _SEGMENTS_SQL + f"\nSELECT path, position, start, {_hms('start')} AS t FROM segments"

_UTTERANCES_SQL = _SEGMENTS_SQL + f""",
stripped AS (
  SELECT path, position AS segment, start,
         regexp_replace(text, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS text
  FROM segments
),
utterances AS (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY segment) AS position,
         regexp_extract(path, '/media/([^/]+)', 1) AS session_id, start, {_hms('start')} AS t, text
  FROM stripped WHERE text IS NOT NULL AND text <> ''
)"""

# Timed, stripped utterances of every recording.
RECORDING_UTTERANCES_SQL = _UTTERANCES_SQL + "\nSELECT path, position, session_id, t, text FROM utterances"


def _clipped_sql() -> str:
    from questlog.operators.messages import seconds_sql

    return _UTTERANCES_SQL + f""",
bounds AS (
  SELECT request_id, source, out_path, requested_at,
         CASE WHEN clip_start IS NULL OR clip_start = '' THEN 0 ELSE {seconds_sql('clip_start')} END AS start_s,
         CASE WHEN clip_end IS NULL OR clip_end = '' THEN 359999 ELSE {seconds_sql('clip_end')} END AS end_s
  FROM transcribe_requests
),
clipped AS (
  SELECT b.request_id, b.out_path, u.position, {_hms('u.start - b.start_s')} AS t, u.text
  FROM bounds b JOIN utterances u ON u.path = b.source
  WHERE b.start_s IS NOT NULL AND b.end_s IS NOT NULL AND u.start >= b.start_s AND u.start < b.end_s
)"""


# Utterances of each requested recording inside the request's span, rebased.
CLIPPED_UTTERANCES_SQL = _clipped_sql() + "\nSELECT request_id, position, t, text FROM clipped"

# Rows of every transcription request, numbered per request.
TRANSCRIBED_REQUESTS_SQL = _clipped_sql() + """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY position) AS seq,
       regexp_extract(out_path, 'session_id=([^/]*)', 1) AS session_id, t, text
FROM clipped
"""

# Sentences of the transcript that is written for each output path, paths ranked in order.
WRITTEN_SENTENCES_SQL = _clipped_sql() + """,
winners AS (
  SELECT request_id, out_path, dense_rank() OVER (ORDER BY out_path) AS path_rank FROM bounds
  WHERE start_s IS NOT NULL AND end_s IS NOT NULL AND source IN (SELECT path FROM d)
  QUALIFY row_number() OVER (PARTITION BY out_path ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT request_id, path_rank, row_number() OVER (PARTITION BY request_id ORDER BY position) AS seq,
       regexp_extract(out_path, 'session_id=([^/]*)', 1) AS session_id, t, text
FROM clipped JOIN winners USING (request_id, out_path)
"""
