"""Topic rows: decoding raw and enriched messages, rejects, and stream sources.

A topic row is ``(key, value, topic, partition, offset, timestamp, timestampType)``
as a Kafka source delivers it. Values are UTF-8 JSON written by loosely typed
producers, so decoding types every field and sets aside what is not one object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.jsonvals import integer_text, is_json, json_object, starts_object, utf8_status
from questlog.schemas import ENRICHED_FIELDS, TRANSPORT
from questlog.session import ship_package
from questlog.sources.topic_folder import TopicFolder

EVENT_FIELDS = ["t", "text", "session_id", "campaign"]


def classify_messages(raw: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Every raw row with ``reason`` (null when it is one JSON object) and ``_obj``, the texts of its ``fields``.

    Each step is a column of its own, so the JSON text is parsed once per row:
    projections that would repeat a parse are not merged by the optimizer, and a
    filter on ``reason`` reads the projected columns instead of parsing again.
    """
    text, valid = utf8_status(F.col("value"))
    staged = raw.withColumn("_text", F.when(valid, text))
    staged = staged.withColumn("_json", F.col("_text").isNotNull() & is_json(F.col("_text")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.col("_json"), F.lit("not_json"))
        .when(~starts_object(F.col("_text")), F.lit("not_object"))
    )
    staged = staged.withColumn("reason", reason)
    found = json_object(F.col("_text"), fields) if fields else F.lit(None)
    return _after_parse(staged.withColumn("_obj", F.when(F.col("reason").isNull(), found)).drop("_text", "_json"))


def _after_parse(df: DataFrame) -> DataFrame:
    """Pass the parse results through a one-element ``inline``. Filters on its
    output stay above it, so a filter on ``reason`` is not rewritten into the scan
    with the JSON parse substituted in (which would parse every value again);
    the other columns pass by, so unused ones are still pruned from the scan."""
    others = [c for c in df.columns if c not in ("reason", "_obj")]
    return df.select(*others, F.inline(F.array(F.struct(F.col("reason"), F.col("_obj")))))


def event_decode(raw: DataFrame) -> DataFrame:
    """Decode raw event messages into ``t, text, session_id, campaign``.

    A JSON string is taken as is, another value as compact JSON text, and a missing
    key or null as null, except that ``text`` defaults to ``""`` (it is still sent to
    the model). Text is not trimmed. Messages that are not one JSON object are left
    out; ``message_rejects`` lists them. The topic position and timestamp are kept.
    """
    classified = classify_messages(raw, EVENT_FIELDS).filter(F.col("reason").isNull())
    return classified.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        F.col("_obj.t").alias("t"),
        F.coalesce("_obj.text", F.lit("")).alias("text"),
        F.col("_obj.session_id").alias("session_id"),
        F.col("_obj.campaign").alias("campaign"),
    )


def message_rejects(raw: DataFrame) -> DataFrame:
    """Raw messages that do not decode, with ``reason`` ``null``, ``not_json`` or
    ``not_object`` and the value as text (invalid bytes replaced by U+FFFD)."""
    return (
        classify_messages(raw)
        .filter(F.col("reason").isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            "reason",
            F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
        )
    )


def enriched_decode(feed: DataFrame, keep_reason: bool = False) -> DataFrame:
    """Decode enriched-topic messages into the 11 enriched fields.

    The ten text fields follow the string rule of ``event_decode`` (no default);
    ``roll`` is typed as an integer or null. Undecodable messages are dropped
    unless ``keep_reason`` is set, in which case every row comes back with ``reason``.
    """
    classified = classify_messages(feed, ENRICHED_FIELDS)
    if not keep_reason:
        classified = classified.filter(F.col("reason").isNull())
    fields = [(integer_text(F.col("_obj.roll")) if name == "roll" else F.col(f"_obj.{name}")).alias(name) for name in ENRICHED_FIELDS]
    extra = [F.col("reason")] if keep_reason else []
    return classified.select("topic", "partition", "offset", "timestamp", *fields, *extra)


def event_stream_source(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "kafka",
    max_per_batch: int | None = 10,
    starting: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of topic rows, capped per micro-batch.

    With ``fmt="kafka"``, ``source`` is the topic and ``options`` must carry
    ``kafka.bootstrap.servers``; the cap is ``maxOffsetsPerTrigger`` and offsets are
    checkpointed by the query. With ``fmt="topic_folder"``, ``source`` is a folder of
    Parquet files with topic rows, and the same holds: at most ``max_per_batch`` messages
    make a micro-batch, the checkpoint keeps message offsets, and ``starting="latest"``
    skips what is there when the query first starts. Spark ends an ``availableNow`` run
    of such a source after one micro-batch, so use another trigger to go through a backlog.

    With a file format such as ``"parquet"``, Spark's file stream reads the folder from
    its earliest file, in the order of modification times. It counts files, so with a cap
    each micro-batch is one file; write files of at most ``max_per_batch`` messages.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", starting)
        )
        if max_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
        return reader.options(**options).load().select(*[f.name for f in TRANSPORT.fields])
    if fmt == TopicFolder.name():
        ship_package(spark)
        spark.dataSource.register(TopicFolder)
        reader = spark.readStream.format("topic_folder").option("starting", starting).option("max_per_batch", max_per_batch or 0)
        return reader.options(**options).load(source)
    if starting != "earliest":
        raise ValueError("a file stream is read from the earliest file; use topic_folder to start at the latest message")
    reader = spark.readStream.format(fmt).schema(TRANSPORT)
    if max_per_batch:
        reader = reader.option("maxFilesPerTrigger", 1)
    return reader.options(**options).load(source)


# Reference SQL (DuckDB, topic tables registered as views by name) ----------------

def decoded_events_sql(extra: tuple[str, ...] = ()) -> str:
    """Reference SQL of decoded raw messages, keeping the ``extra`` raw columns."""
    more = "".join(f" {c}," for c in extra)
    return f"""
WITH m AS (
  SELECT "partition", "offset", "timestamp",{more} try(decode(value)) AS txt FROM raw_messages
), o AS (
  SELECT "partition", "offset", "timestamp",{more} txt::JSON AS obj FROM m
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
)
SELECT "partition", "offset", "timestamp",{more}
       obj->>'t' AS t, coalesce(obj->>'text', '') AS text,
       obj->>'session_id' AS session_id, obj->>'campaign' AS campaign
FROM o
"""


# Raw messages whose value is valid UTF-8 holding exactly one JSON object.
DECODED_EVENTS_SQL = decoded_events_sql()

# The same, keeping the transport key.
DECODED_EVENTS_SQL_WITH_KEY = decoded_events_sql(("key",))

# Raw messages that are not one JSON object, with the reason.
REJECTED_MESSAGES_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM raw_messages
)
SELECT "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null'
            WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_json'
            ELSE 'not_object' END AS reason,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(txt, '<invalid utf-8>') END AS raw
FROM m
WHERE value IS NULL OR txt IS NULL OR NOT json_valid(txt) OR json_type(txt::JSON) <> 'OBJECT'
"""

# The integer rule for 'roll': a JSON integer, or a string of sign and digits, in INT range.
_ROLL_SQL = """CASE WHEN json_type(obj->'roll') IN ('BIGINT', 'UBIGINT') THEN try_cast(obj->>'roll' AS INTEGER)
            WHEN json_type(obj->'roll') = 'VARCHAR' AND regexp_full_match(obj->>'roll', '[+-]?[0-9]+')
            THEN try_cast(obj->>'roll' AS INTEGER) END"""

# Served documents: decoded enriched events with their ingest instant and UTC date.
SERVED_DOCUMENTS_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", try(decode(value)) AS txt FROM enriched_feed
), o AS (
  SELECT "partition", "offset", txt::JSON AS obj FROM m
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
), d AS (
  SELECT "partition", "offset",
         obj->>'event_time' AS event_time, obj->>'session_id' AS session_id,
         obj->>'campaign' AS campaign, obj->>'raw_text' AS raw_text,
         obj->>'character' AS "character", obj->>'action' AS action,
         {_ROLL_SQL} AS roll,
         obj->>'roll_type' AS roll_type, obj->>'party_risk' AS party_risk,
         obj->>'dm_hint' AS dm_hint, obj->>'ingest_ts' AS ingest_ts
  FROM o
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ingest_ts,
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
         THEN try_cast(ingest_ts AS TIMESTAMPTZ) END AS ingest_time
  FROM d
)
SELECT *, CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_date FROM t
"""
