"""Queries over decoded raw messages: arrival order, context, prompts, time
checks, and transport-level audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.timecodes import offset_to_seconds
from questlog.operators.ordering import last_before, recent_entries, running_count, running_sums
from questlog.session import materialize
from questlog.tasks import CLOSING_LINE, CONTEXT_PREFIX, SENTENCE_PREFIX, SENTENCE_SUFFIX, TABLETOP, Task

def _entry():
    return F.struct(F.col("t"), F.col("text"))


def arrival_order(events: DataFrame, session: str = "session_id") -> DataFrame:
    """Number each session's events from 1 in ascending ``(partition, offset)``."""
    return running_count(events, session, ["partition"], "offset", "position")


def context_window(events: DataFrame, kept: DataFrame | None = None, n: int = 5, session: str = "session_id") -> DataFrame:
    """Attach ``context_seen``: the previous ``n`` events of the session, oldest
    first; and, when ``kept`` flags are known (a boolean column ``kept`` on
    ``events`` or ``kept`` given as a DataFrame of ``partition, offset, kept``),
    ``context_kept``: the previous ``n`` kept events. The current event is never
    in its own context."""
    base = events
    if kept is not None:
        base = base.join(kept.select("partition", "offset", F.col("kept").alias("_kept")), ["partition", "offset"], "left")
    elif "kept" in events.columns:
        base = base.withColumn("_kept", F.col("kept"))
    specs = [("position", F.lit(1).cast("bigint"), True)]
    if "_kept" in base.columns:
        base = base.withColumn("_kept", F.coalesce("_kept", F.lit(False)))
        specs.append(("_kept_rank", F.col("_kept").cast("bigint"), True))
    ranked = running_sums(base, session, ["partition"], "offset", specs)
    if "_kept" in base.columns:
        # A kept event gathers the kept ones up to itself; each event then looks back to the last of them.
        ranked = materialize(ranked.withColumn("_rank", F.when(F.col("_kept"), F.col("_kept_rank")).otherwise(F.col("position"))))
        ranked = recent_entries(ranked, [session, "_kept"], "_rank", _entry(), n, "_recent", inclusive=True)
        ranked = last_before(ranked, session, ["partition"], "offset", F.when(F.col("_kept"), F.col("_recent")), "context_kept")
        none = F.array().cast(ranked.schema["context_kept"].dataType)
        ranked = ranked.withColumn("context_kept", F.coalesce("context_kept", none)).drop("_kept", "_kept_rank", "_rank", "_recent")
    return recent_entries(ranked, [session], "position", _entry(), n, "context_seen")


def prompt_build(with_context: DataFrame, context_col: str = "context", task: Task = TABLETOP) -> DataFrame:
    """The model request of each event: the task's instructions as ``system`` and a
    three-line ``user`` message with the context as compact JSON and the sentence."""
    context_json = F.to_json(F.col(context_col), {"ignoreNullFields": "false"})
    user = F.concat_ws(
        "\n",
        F.concat(F.lit(CONTEXT_PREFIX), context_json),
        F.concat(F.lit(SENTENCE_PREFIX), F.coalesce(F.col("text"), F.lit("")), F.lit(SENTENCE_SUFFIX)),
        F.lit(CLOSING_LINE),
    )
    return with_context.withColumn("system", F.lit(task.instructions)).withColumn("user", user)


def seconds_of(events: DataFrame) -> DataFrame:
    return events.withColumn("seconds", offset_to_seconds(F.col("t")))


def session_handover_gaps(events: DataFrame, threshold_s: int = 30, session: str = "session_id") -> DataFrame:
    """Stretches of game time longer than ``threshold_s`` seconds in which a session has no event.

    Only the distinct times of a session count, so repeated or reordered messages
    change nothing. Events without a session or a readable time are left out.
    """
    times = events.select(session, offset_to_seconds(F.col("t")).alias("gap_end_s")).dropna().distinct()
    times = last_before(times, session, [], "gap_end_s", F.col("gap_end_s"), "gap_start_s")
    gaps = times.select(session, "gap_start_s", "gap_end_s", F.try_subtract("gap_end_s", "gap_start_s").alias("gap_s"))
    return gaps.filter(F.col("gap_s") > threshold_s)


def out_of_order_events(events: DataFrame, session: str = "session_id") -> DataFrame:
    """Events whose game time is earlier than that of the nearest earlier event of
    the session with a known time, with the size of the step back."""
    s = offset_to_seconds(F.col("t"))
    rows = events.select(session, "partition", "offset", "t", s.alias("s"))
    known = F.when(F.col("s").isNotNull(), F.struct(F.col("s"), F.col("t")))
    rows = last_before(rows, session, ["partition"], "offset", known, "_prev")
    return rows.filter(F.col("s").isNotNull() & (F.col("s") < F.col("_prev.s"))).select(
        "partition",
        "offset",
        session,
        "t",
        F.col("_prev.t").alias("previous_t"),
        (F.col("_prev.s") - F.col("s")).alias("seconds_back"),
    )


def key_session_mismatch(events: DataFrame) -> DataFrame:
    """Decoded messages whose transport key disagrees with the session inside them."""
    key_session = F.col("key").cast("string")
    issue = (
        F.when(F.col("key").isNull(), F.lit("no_key"))
        .when(F.col("session_id").isNull(), F.lit("no_session"))
        .when(key_session != F.col("session_id"), F.lit("differs"))
    )
    return events.select(
        "partition", "offset", key_session.alias("key_session"), "session_id", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def raw_duplicate_sends(raw: DataFrame) -> DataFrame:
    """Messages whose bytes equal those of the nearest earlier message with the same
    key in the same partition: a producer retry. Repeats of repeats are listed too."""
    keyed = raw.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "key", "value"
    )
    prev = last_before(keyed, ["topic", "partition", "key"], [], "offset", F.struct("offset", "value"), "_prev")
    return prev.filter(F.col("_prev.value") == F.col("value")).select(
        "partition",
        "offset",
        F.col("_prev.offset").alias("previous_offset"),
        F.col("key").cast("string").alias("session"),
    )


# Reference SQL (DuckDB, tables registered as views by name) ---------------------

def _over_decoded(body: str) -> str:
    from questlog.sources.topic import DECODED_EVENTS_SQL_WITH_KEY

    return f"WITH decoded AS ({DECODED_EVENTS_SQL_WITH_KEY})\n{body}"


# HH:MM:SS, MM:SS or SS of a text column to whole seconds, null when malformed.
def seconds_sql(column: str) -> str:
    return f"""(CASE WHEN {column} IS NOT NULL
        AND len(string_split({column}, ':')) <= 3
        AND list_bool_and(list_transform(string_split({column}, ':'), lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
      THEN list_reduce(list_prepend(0::HUGEINT, list_transform(string_split({column}, ':'), lambda x: try_cast(x AS HUGEINT))),
                       lambda a, b: a * 60 + b)::BIGINT END)"""


# Position of every decoded message in its session's (partition, offset) order.
ARRIVAL_POSITIONS_SQL = _over_decoded("""
SELECT "partition", "offset", session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY "partition", "offset") AS position
FROM decoded
""")

# Game time of every decoded message in whole seconds.
MESSAGE_SECONDS_SQL = _over_decoded(f"""
SELECT "partition", "offset", t, {seconds_sql('t')} AS seconds FROM decoded
""")

# Decoded messages whose transport key is not their session.
KEY_MISMATCHES_SQL = _over_decoded("""
SELECT "partition", "offset", try(decode(key)) AS key_session, session_id,
       CASE WHEN key IS NULL THEN 'no_key' WHEN session_id IS NULL THEN 'no_session' ELSE 'differs' END AS issue
FROM decoded
WHERE key IS NULL OR session_id IS NULL OR try(decode(key)) <> session_id
""")

# Messages whose bytes repeat the nearest earlier message with the same key in the partition.
REPEATED_SENDS_SQL = """
SELECT "partition", "offset", previous_offset, decode(key) AS session FROM (
  SELECT "partition", "offset", key, value,
         lag(value) OVER w AS previous_value, lag("offset") OVER w AS previous_offset
  FROM raw_messages WHERE key IS NOT NULL AND value IS NOT NULL
  WINDOW w AS (PARTITION BY topic, "partition", key ORDER BY "offset")
) WHERE value = previous_value
"""

# Messages whose game time is below the nearest earlier known time of the session.
BACKWARD_STEPS_SQL = _over_decoded(f"""
SELECT "partition", "offset", session_id, t, previous_t, previous_s - s AS seconds_back FROM (
  SELECT *,
         last_value(CASE WHEN s IS NOT NULL THEN s END IGNORE NULLS) OVER w AS previous_s,
         last_value(CASE WHEN s IS NOT NULL THEN t END IGNORE NULLS) OVER w AS previous_t
  FROM (SELECT *, {seconds_sql('t')} AS s FROM decoded)
  WINDOW w AS (PARTITION BY session_id ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE s IS NOT NULL AND s < previous_s
""")

# Neighbouring game times of a session that lie more than 30 seconds apart.
SESSION_GAPS_SQL = _over_decoded(f"""
SELECT session_id, gap_start_s, gap_end_s, gap_end_s - gap_start_s AS gap_s FROM (
  SELECT session_id, s AS gap_end_s, lag(s) OVER (PARTITION BY session_id ORDER BY s) AS gap_start_s
  FROM (SELECT DISTINCT session_id, {seconds_sql('t')} AS s FROM decoded) WHERE session_id IS NOT NULL AND s IS NOT NULL
) WHERE gap_end_s - gap_start_s > 30
""")
