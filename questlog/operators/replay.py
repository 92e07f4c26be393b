"""Replaying transcripts as a live session: event envelopes and release times.

Replay is scheduled, never slept: each event gets the wait before it and its
release time from the start, at the session's replay speed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.timecodes import offset_to_seconds
from questlog.operators.components import settled
from questlog.operators.ordering import DEFAULT_BLOCK

# Replay defaults: speed factor, seconds before the first event, longest wait.
DEFAULT_SPEED = 8.0
DEFAULT_START_DELAY = 25.0
MAX_WAIT = 30.0


def event_envelope(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wrap utterances as raw events: add the catalogued campaign (null when the
    session is not listed), default missing text to ``""`` and drop other fields."""
    campaigns = catalog.select(F.col("session_id").alias("_sid"), F.col("campaign"))
    joined = utterances.join(campaigns, utterances["session_id"] == campaigns["_sid"], "left")
    return joined.select(
        "session_id", "seq", "t", F.coalesce(F.col("text"), F.lit("")).alias("text"), "campaign"
    )


def replay_schedule(
    events: DataFrame,
    catalog: DataFrame | None = None,
    speed: float = DEFAULT_SPEED,
    start_delay: float = DEFAULT_START_DELAY,
    max_wait: float = MAX_WAIT,
    *,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``s``, ``wait_s`` and ``release_s`` per session in ``seq`` order.

    ``wait_s`` is 0 for a session's first event and otherwise
    ``min(max((s - previous s) / speed, 0), max_wait)``, where ``s`` is the game time
    in seconds (null counts as 0) and the previous value is used even when time
    went backwards. ``release_s`` is the start delay plus the running sum of waits.
    The catalog's ``speed`` and ``start_delay_s`` override the defaults per session.

    Sessions are worked on in blocks of ``block`` numbers, so a long one is no single
    task. A table with a row for each block carries the last time and the wait so far
    from block to block.
    """
    rows = events.withColumn("s", F.coalesce(offset_to_seconds(F.col("t")), F.lit(0)).cast("bigint"))
    if catalog is not None:
        settings = catalog.select(
            F.col("session_id").alias("_sid"), F.col("speed").alias("_speed"), F.col("start_delay_s").alias("_delay")
        )
        rows = rows.join(settings, rows["session_id"] == settings["_sid"], "left").drop("_sid")
    else:
        rows = rows.withColumn("_speed", F.lit(None).cast("double")).withColumn("_delay", F.lit(None).cast("double"))
    rows = rows.withColumn("_speed", F.coalesce(F.col("_speed"), F.lit(float(speed)))).withColumn(
        "_delay", F.coalesce(F.col("_delay"), F.lit(float(start_delay)))
    )

    def wait_after(previous: Column) -> Column:
        step = (F.col("s") - previous).cast("double") / F.col("_speed")
        return F.when(previous.isNull(), 0.0).otherwise(F.least(F.greatest(step, F.lit(0.0)), F.lit(float(max_wait))))

    # Written once, as the rows and the starts of their blocks both come from here.
    rows = settled(rows.withColumn("_block", F.floor(F.col("seq") / block)))
    in_block = Window.partitionBy("session_id", "_block").orderBy("seq")
    by_block = Window.partitionBy("_session").orderBy("_of")
    starts = (
        rows.withColumn("_wait", wait_after(F.lag("s").over(in_block)))
        .groupBy(F.col("session_id").alias("_session"), F.col("_block").alias("_of"))
        .agg(
            F.sum("_wait").alias("_within"),
            F.min_by(F.struct("s", "_speed"), "seq").alias("_first"),
            F.max_by("s", "seq").alias("_last"),
        )
        .select("*", F.lag("_last").over(by_block).alias("_carried"))
        .select("*", "_first.*")
        .withColumn("_total", F.col("_within") + wait_after(F.col("_carried")))
        .withColumn("_start", F.coalesce(F.sum("_total").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .select("_session", "_of", "_carried", "_start")
    )
    rows = rows.join(starts, F.col("session_id").eqNullSafe(F.col("_session")) & (F.col("_block") == F.col("_of")))
    rows = rows.withColumn("_previous", F.coalesce(F.lag("s").over(in_block), "_carried"))
    rows = rows.withColumn("wait_s", wait_after(F.col("_previous")))
    waited = F.sum("wait_s").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(
        *events.columns,
        "s",
        "wait_s",
        (F.col("_delay") + F.col("_start") + waited).alias("release_s"),
        (F.col("s") < F.col("_previous")).alias("backwards"),
    )


def replay_duration_by_session(scheduled: DataFrame) -> DataFrame:
    """Per session: events replayed, last release time and backward steps."""
    return scheduled.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("release_s").alias("last_release_s"),
        F.count(F.when(F.col("backwards"), 1)).alias("backwards"),
    )


# Reference SQL (DuckDB, tables registered as views by name) ---------------------

def _envelopes_sql() -> str:
    from questlog.sources.transcripts import SCANNED_UTTERANCES_SQL

    return f"""
WITH scanned AS ({SCANNED_UTTERANCES_SQL}),
envelopes AS (
  SELECT s.session_id, s.seq, s.t, coalesce(s.text, '') AS text, c.campaign
  FROM scanned s LEFT JOIN session_catalog c ON s.session_id = c.session_id
)"""


def _schedule_sql() -> str:
    from questlog.operators.messages import seconds_sql

    return _envelopes_sql() + f""",
timed AS (
  SELECT e.*, coalesce({seconds_sql('e.t')}, 0) AS s, coalesce(c.speed, 8.0) AS v, coalesce(c.start_delay_s, 25.0) AS d
  FROM envelopes e LEFT JOIN session_catalog c ON e.session_id = c.session_id
), waits AS (
  SELECT *, lag(s) OVER (PARTITION BY session_id ORDER BY seq) AS previous_s FROM timed
), scheduled AS (
  SELECT *, CASE WHEN previous_s IS NULL THEN 0.0 ELSE least(greatest((s - previous_s) / v, 0.0), 30.0) END AS wait_s
  FROM waits
)"""


# Scanned utterances wrapped with the catalogued campaign.
EVENT_ENVELOPES_SQL = _envelopes_sql() + "\nSELECT session_id, seq, t, text, campaign FROM envelopes"

# Wait and release time of every replayed event at its session's speed.
REPLAY_TIMES_SQL = _schedule_sql() + """
SELECT session_id, seq, wait_s,
       d + sum(wait_s) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_s
FROM scheduled
"""

# Events, last release time and backward steps per replayed session.
REPLAY_DURATIONS_SQL = _schedule_sql() + """
, released AS (
  SELECT *, d + sum(wait_s) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_s
  FROM scheduled
)
SELECT session_id, count(*) AS events, max(release_s) AS last_release_s,
       count(*) FILTER (WHERE s < previous_s) AS backwards
FROM released GROUP BY session_id
"""
