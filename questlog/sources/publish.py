"""Publishing events as topic rows, to Kafka or to files of topic rows.

Rows are keyed by session and written in session order by one task per
session, so a consumer that reads one topic partition sees each session in
order. Values are UTF-8 JSON with nulls written out and non-ASCII unescaped.

With a file sink each written file plays the part of a topic partition:
``partition`` is the writing task and ``offset`` the row's index in its file.
Kafka support needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.schemas import ENRICHED_FIELDS

EVENT_VALUE_FIELDS = ["t", "text", "session_id", "campaign"]
_INDEX_BITS = (1 << 33) - 1


def json_value(fields: Sequence[str]) -> F.Column:
    """UTF-8 JSON bytes of the named columns, with nulls written as null."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"}), "UTF-8")


def session_key(session: str = "session_id") -> F.Column:
    return F.encode(F.col(session), "UTF-8")


def _write(rows: DataFrame, path: str | None, kafka: dict | None, mode: str) -> None:
    if kafka is not None:
        options = dict(kafka)
        rows.select("key", "value").write.format("kafka").options(**options).save()
        return
    rows.write.mode(mode).parquet(path)


def event_publish(
    events: DataFrame,
    path: str | None = None,
    *,
    kafka: dict | None = None,
    partitions: int | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Publish raw events ``(session_id, seq, t, text, campaign)`` keyed by session.

    Returns the rows as written (``session_id, seq, key, value``, plus ``partition``
    and ``offset`` for files), lazily; pass ``path`` for files or ``kafka`` options
    (``kafka.bootstrap.servers`` and ``topic``) for a topic.
    """
    rows = events.select(
        "session_id", "seq", session_key().alias("key"), json_value(EVENT_VALUE_FIELDS).alias("value")
    )
    parted = rows.repartition(partitions, "session_id") if partitions else rows.repartition("session_id")
    ordered = parted.sortWithinPartitions(F.col("session_id").asc_nulls_first(), "seq")
    ordered = ordered.withColumn("partition", F.spark_partition_id()).withColumn(
        "offset", F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_BITS))
    )
    _write(ordered, path, kafka, mode)
    return ordered


def enriched_rows(enriched: DataFrame) -> DataFrame:
    """Topic rows of enriched events: key by session (null when unknown), JSON value
    of the 11 fields, and the source message's ``partition`` and ``offset``."""
    return enriched.select(
        "partition", "offset", session_key().alias("key"), json_value(ENRICHED_FIELDS).alias("value")
    )


def enriched_publish(enriched: DataFrame, path: str | None = None, *, kafka: dict | None = None, mode: str = "append") -> None:
    """Publish enriched events; an empty input writes nothing."""
    rows = enriched_rows(enriched)
    if rows.isEmpty():
        return
    _write(rows, path, kafka, mode)


# Reference SQL (DuckDB, tables registered as views by name) ---------------------

def _published_events_sql() -> str:
    from questlog.operators.replay import _envelopes_sql

    return _envelopes_sql() + """
SELECT session_id, seq, encode(session_id) AS key,
       encode(json_object('t', t, 'text', text, 'session_id', session_id, 'campaign', campaign)::VARCHAR) AS value
FROM envelopes"""


# Replayed events as topic rows keyed by session.
PUBLISHED_EVENTS_SQL = _published_events_sql()


def _published_enriched_sql() -> str:
    from questlog.operators.replies import REPROCESSED_REPLIES_SQL

    return f"""WITH e AS ({REPROCESSED_REPLIES_SQL})
SELECT "partition", "offset", encode(session_id) AS key,
       encode(json_object('event_time', event_time, 'session_id', session_id, 'campaign', campaign,
                          'raw_text', raw_text, 'character', "character", 'action', action, 'roll', roll,
                          'roll_type', roll_type, 'party_risk', party_risk, 'dm_hint', dm_hint,
                          'ingest_ts', ingest_ts)::VARCHAR) AS value
FROM e"""


# Reprocessed enriched events as topic rows keyed by session.
PUBLISHED_ENRICHED_SQL = _published_enriched_sql()


def _replayed_topic_sql() -> str:
    from questlog.operators.replay import _schedule_sql

    return _schedule_sql() + """
SELECT session_id, seq, t, text, campaign, wait_s,
       d + sum(wait_s) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_s,
       encode(session_id) AS key,
       encode(json_object('t', t, 'text', text, 'session_id', session_id, 'campaign', campaign)::VARCHAR) AS value
FROM scheduled"""


# Stored transcripts replayed as a keyed topic with release times.
REPLAYED_TOPIC_SQL = _replayed_topic_sql()
