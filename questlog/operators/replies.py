"""From model reply text to a typed annotation, and what happens around it.

``parse_reply`` is the single definition of how a reply is read: strip it, cut
from the first ``{`` to the last ``}`` when both occur, parse it as JSON, and type
the fields. The model fold calls it inline, because the verdict is needed before
the next call; ``reply_parse`` applies it to stored replies in Arrow batches.
Python's JSON parser is used in both places because Spark's parser takes the
first of two concatenated objects and rejects duplicate keys, while replies must
fail on the former and let the last duplicate win.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from questlog.functions.text import first_code_points
from questlog.functions.timecodes import utc_iso_micros
from questlog.schemas import ANNOTATION, ANNOTATION_FIELDS
from questlog.session import ship_package
from questlog.tasks import TABLETOP, Task

_BRACED = re.compile(r"\{.*\}", re.DOTALL)
# Ten digits hold every INT; leading zeros are free.
_DIGITS = re.compile(r"[+-]?0*[0-9]{1,10}")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

CALL_FAILED = "call_failed"
PARSE_FAILED = "parse_failed"


def _as_text(value):
    """Strings as they are, other values as compact JSON. Half of a surrogate pair has
    no UTF-8 form and becomes a replacement character."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_roll(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if _INT_MIN <= value <= _INT_MAX else None
    if isinstance(value, str) and _DIGITS.fullmatch(value):
        number = int(value.lstrip("+-").lstrip("0") or "0") * (-1 if value[0] == "-" else 1)
        return number if _INT_MIN <= number <= _INT_MAX else None
    return None


def cut_reply(reply: str) -> str:
    """The widest stretch of a reply in braces, or all of it when there is none."""
    braced = _BRACED.search(reply)
    return braced.group() if braced else reply


def parse_reply(reply: str | None, task: Task = TABLETOP) -> dict:
    """Type one reply: ``error`` (null, or ``parse_failed``), ``kept`` and the fields.

    The verdict is Python truthiness with a default of true, so a missing verdict
    or the string ``"false"`` keeps the event, while ``false``, ``null``, ``0``,
    ``""``, ``[]`` and ``{}`` drop it. Defaults apply only to missing keys; an
    explicit null stays null.
    """
    empty = {"error": PARSE_FAILED, "kept": None, **{name: None for name in ANNOTATION_FIELDS}}
    if reply is None:
        return dict(empty, error=CALL_FAILED)
    try:
        value = json.loads(cut_reply(reply))
    except (ValueError, RecursionError):
        return empty
    if not isinstance(value, dict):
        return empty
    out = {"error": None, "kept": bool(value.get(task.verdict_field, True))}
    for name in ANNOTATION_FIELDS:
        raw = value[name] if name in value else task.defaults.get(name)
        out[name] = _as_roll(raw) if name == "roll" else _as_text(raw)
    return out


def _parse_batch(replies: pd.Series) -> pd.DataFrame:
    rows = [parse_reply(r if isinstance(r, str) else None) for r in replies]
    frame = pd.DataFrame(rows, columns=[f.name for f in ANNOTATION.fields])
    frame["roll"] = frame["roll"].astype("Int32")
    frame["kept"] = frame["kept"].astype("boolean")
    return frame


_parse_udf = F.pandas_udf(_parse_batch, ANNOTATION)


def parsed_reply(reply: Column) -> Column:
    """A struct column of ``parse_reply`` over a reply text column (Arrow-batched)."""
    ship_package(SparkSession.getActiveSession())
    return _parse_udf(reply)


def reply_parse(calls: DataFrame) -> DataFrame:
    """Parse stored replies, one row per distinct ``call_id``.

    A call with an error or no reply gets ``error = 'call_failed'`` and null fields.
    """
    # Dealt out first: copies are then sought once, in partitions of even size, not also in whole files.
    distinct = calls.repartition("call_id").dropDuplicates(["call_id"])
    parsed = parsed_reply(F.when(F.col("error").isNull(), F.col("reply")))
    return distinct.withColumn("_p", parsed).select(
        "*", *[F.col("_p")[f.name].alias("p_" + f.name) for f in ANNOTATION.fields]
    ).drop("_p")


def error_fallback(parsed_calls: DataFrame, events: DataFrame, task: Task = TABLETOP) -> DataFrame:
    """Give every failed call the task's fixed fallback annotation.

    ``parsed_calls`` is ``reply_parse`` output; ``events`` is ``event_decode`` output.
    Calls whose message did not decode are left out. A failed call (an error from
    the call or from parsing) is kept with ``fell_back`` true; others carry the
    parsed verdict and fields.
    """
    joined = parsed_calls.join(
        events.select("topic", "partition", "offset", "text", "t", "session_id", "campaign").withColumnRenamed(
            "session_id", "event_session_id"
        ),
        ["topic", "partition", "offset"],
    )
    failed = F.col("p_error").isNotNull()
    fb = task.fallback
    action_fallback = first_code_points(F.col("text"), task.fallback_action_chars)

    def pick(name: str, fallback: Column) -> Column:
        return F.when(failed, fallback).otherwise(F.col("p_" + name)).alias(name)

    return joined.select(
        "call_id",
        "topic",
        "partition",
        "offset",
        "requested_at",
        "latency_ms",
        F.col("error").alias("call_error"),
        F.col("p_error").alias("reply_error"),
        "t",
        "text",
        F.col("event_session_id").alias("session_id"),
        "campaign",
        failed.alias("fell_back"),
        pick("kept", F.lit(True)),
        pick("character", F.lit(fb["character"])),
        pick("action", action_fallback),
        pick("roll", F.lit(fb["roll"]).cast("int")),
        pick("roll_type", F.lit(fb["roll_type"])),
        pick("party_risk", F.lit(fb["party_risk"])),
        pick("dm_hint", F.lit(fb["dm_hint"])),
    )


def relevance_filter(annotated: DataFrame) -> DataFrame:
    """Keep rows whose verdict is true; fallbacks are always kept."""
    return annotated.filter(F.col("kept"))


def enriched_project(kept: DataFrame, clock: Column | None = None) -> DataFrame:
    """The 11-field enriched record from kept annotated events.

    ``clock`` is the instant stamped as ``ingest_ts`` (for stored calls, request
    time plus latency); by default the current time.
    """
    stamp = clock if clock is not None else F.current_timestamp()
    return kept.select(
        "*",
        F.col("t").alias("event_time"),
        F.coalesce(F.col("text"), F.lit("")).alias("raw_text"),
        utc_iso_micros(stamp).alias("ingest_ts"),
    )


def call_clock() -> Column:
    """Request time plus latency of a logged model call."""
    return F.timestamp_micros(F.unix_micros("requested_at") + F.col("latency_ms").cast("bigint") * 1000)


def outcome_log(annotated: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Per call: ``enriched``, ``dropped`` or ``failed``, with the reason and a snippet.

    Pass an ``Observation`` to collect the three counters when the result is computed.
    """
    outcome = (
        F.when(F.col("fell_back"), F.lit("failed"))
        .when(F.col("kept"), F.lit("enriched"))
        .otherwise(F.lit("dropped"))
    )
    error = F.when(F.col("reply_error") == "call_failed", F.col("call_error")).when(
        F.col("reply_error") == "parse_failed", F.lit("parse_failed")
    )
    out = annotated.select(
        "*",
        outcome.alias("outcome"),
        error.alias("error"),
        first_code_points(F.coalesce(F.col("text"), F.lit("")), 60).alias("snippet"),
    )
    if observation is not None:
        out = out.observe(
            observation,
            F.count(F.when(F.col("outcome") == "enriched", 1)).alias("enriched"),
            F.count(F.when(F.col("outcome") == "dropped", 1)).alias("dropped"),
            F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
        )
    return out


def latest_call(calls: DataFrame) -> DataFrame:
    """The latest call per message: latest ``requested_at``, ties to the larger ``call_id``.

    A max over a struct is a plain hash aggregate with map-side combining, so a
    message asked many times never gathers its calls in one place.
    """
    best = calls.groupBy("topic", "partition", "offset").agg(
        F.max(F.struct("requested_at", "call_id")).alias("_best")
    )
    return best.select("topic", "partition", "offset", F.col("_best.call_id").alias("call_id"))


def stored_answers(calls: DataFrame) -> DataFrame:
    """The answer on record of every message that has one: ``topic, partition, offset, answer``.

    That is the latest call (``requested_at``, ties to the larger ``call_id``) whose
    reply can be read, whatever failed after it. ``answer`` holds ``kept``, the
    annotation fields and ``answered_at``, request time plus latency.
    """
    readable = reply_parse(calls).filter(F.col("p_error").isNull())
    fields = [F.col("p_" + name).alias(name) for name in ("kept", *ANNOTATION_FIELDS)]
    answer = F.struct(*fields, call_clock().alias("answered_at"))
    return readable.groupBy("topic", "partition", "offset").agg(
        F.max_by(answer, F.struct("requested_at", "call_id")).alias("answer")
    )


def model_switch_compare(annotated: DataFrame, answers: DataFrame) -> DataFrame:
    """How often a candidate model's annotations differ from the answers on record.

    ``annotated`` is ``model_enrich`` output that carries ``topic``, ``answers`` is
    ``stored_answers`` output; messages without an answer are not compared. One row
    per ``field``, ``stored`` and ``candidate`` value, with the number ``n`` of messages.
    Verdicts are ``kept``, ``dropped`` or, where the candidate gave no readable reply,
    ``failed``. Risk and roll type are compared where both kept the message.
    """
    def verdict(kept: Column) -> Column:
        return F.when(kept, "kept").otherwise("dropped")

    failed = F.col("error").isNotNull()
    both_kept = F.col("kept") & F.col("answer.kept") & ~failed
    pairs = [F.struct(F.lit("verdict").alias("field"), verdict(F.col("answer.kept")).alias("stored"),
                      F.when(failed, "failed").otherwise(verdict(F.col("kept"))).alias("candidate"))]
    more = [F.struct(F.lit(name).alias("field"), F.col("answer")[name].alias("stored"), F.col(name).alias("candidate"))
            for name in ("party_risk", "roll_type")]
    compared = annotated.join(answers, ["topic", "partition", "offset"])
    listed = compared.select(F.inline(F.when(both_kept, F.array(*pairs, *more)).otherwise(F.array(*pairs))))
    return listed.groupBy("field", "stored", "candidate").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB, tables registered as views by name) ---------------------
# A reply is cut from its first '{' to its last '}', must be one JSON object, and
# a repeated key takes its last value (json_keys and '$.*' keep every key in order).


def _last_value(key: str) -> str:
    keys = "json_keys(obj)"
    return (
        f"(CASE WHEN list_contains({keys}, '{key}') THEN json_extract(obj, '$.*')"
        f"[len({keys}) - list_position(list_reverse({keys}), '{key}') + 1] END)"
    )


def _text_field(key: str, default: str | None) -> str:
    value = _last_value(key)
    missing = "NULL" if default is None else f"'{default}'"
    return (
        f"CASE WHEN {value} IS NULL THEN {missing} WHEN json_type({value}) = 'NULL' THEN NULL "
        f"WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') ELSE {value}::VARCHAR END"
    )


def _verdict() -> str:
    v = _last_value("is_game_event")
    return f"""CASE WHEN {v} IS NULL THEN true
            WHEN json_type({v}) = 'NULL' THEN false
            WHEN json_type({v}) = 'BOOLEAN' THEN {v}::VARCHAR = 'true'
            WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {v}::VARCHAR::DOUBLE <> 0
            WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string({v}, '$') <> ''
            WHEN json_type({v}) = 'ARRAY' THEN json_array_length({v}) > 0
            ELSE len(json_keys({v})) > 0 END"""


def _roll() -> str:
    v = _last_value("roll")
    return f"""CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT') THEN try_cast({v}::VARCHAR AS INTEGER)
            WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string({v}, '$'), '[+-]?[0-9]+')
            THEN try_cast(json_extract_string({v}, '$') AS INTEGER) END"""


def _parsed_calls_sql(calls: str) -> str:
    return f"""
cut AS (
  SELECT *, CASE WHEN error IS NULL AND reply IS NOT NULL THEN regexp_extract(reply, '(?s)[{{].*[}}]') END AS body
  FROM {calls}
), objects AS (
  SELECT *, CASE WHEN body <> '' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS obj
  FROM cut
), parsed AS (
  SELECT *,
    CASE WHEN error IS NOT NULL OR reply IS NULL THEN 'call_failed' WHEN obj IS NULL THEN 'parse_failed' END AS p_error,
    CASE WHEN obj IS NOT NULL THEN {_verdict()} END AS p_kept,
    CASE WHEN obj IS NOT NULL THEN {_text_field('character', '')} END AS p_character,
    CASE WHEN obj IS NOT NULL THEN {_text_field('action', '')} END AS p_action,
    CASE WHEN obj IS NOT NULL THEN {_roll()} END AS p_roll,
    CASE WHEN obj IS NOT NULL THEN {_text_field('roll_type', 'other')} END AS p_roll_type,
    CASE WHEN obj IS NOT NULL THEN {_text_field('party_risk', 'unknown')} END AS p_party_risk,
    CASE WHEN obj IS NOT NULL THEN {_text_field('dm_hint', '')} END AS p_dm_hint
  FROM objects
)"""


def _annotated_sql(calls: str) -> str:
    from questlog.sources.topic import decoded_events_sql

    return f"""
decoded AS ({decoded_events_sql(("topic",))}),
{_parsed_calls_sql(calls)},
annotated AS (
  SELECT p.call_id, p.topic, p."partition", p."offset", p.requested_at, p.latency_ms, p.error AS call_error, p.p_error,
         d.t, d.text, d.session_id, d.campaign,
         p.p_error IS NOT NULL AS fell_back,
         CASE WHEN p.p_error IS NOT NULL THEN true ELSE p.p_kept END AS kept,
         CASE WHEN p.p_error IS NOT NULL THEN '' ELSE p.p_character END AS "character",
         CASE WHEN p.p_error IS NOT NULL THEN substring(d.text, 1, 60) ELSE p.p_action END AS action,
         CASE WHEN p.p_error IS NOT NULL THEN NULL ELSE p.p_roll END AS roll,
         CASE WHEN p.p_error IS NOT NULL THEN 'other' ELSE p.p_roll_type END AS roll_type,
         CASE WHEN p.p_error IS NOT NULL THEN 'unknown' ELSE p.p_party_risk END AS party_risk,
         CASE WHEN p.p_error IS NOT NULL THEN '(suggerimento non disponibile)' ELSE p.p_dm_hint END AS dm_hint
  FROM parsed p JOIN decoded d ON p.topic = d.topic AND p."partition" = d."partition" AND p."offset" = d."offset"
)"""


_DISTINCT_CALLS = "distinct_calls AS (SELECT DISTINCT ON (call_id) * FROM model_calls),"
_LATEST_CALLS = """latest_calls AS (
  SELECT * FROM (SELECT DISTINCT ON (call_id) * FROM model_calls)
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY requested_at DESC, call_id DESC) = 1
),"""

# The latest readable reply of every message that has one.
STORED_ANSWERS_SQL = f"""WITH {_DISTINCT_CALLS}{_parsed_calls_sql('distinct_calls')}
SELECT *, requested_at + to_milliseconds(latency_ms) AS answered_at FROM parsed WHERE p_error IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY requested_at DESC, call_id DESC) = 1"""

# Every distinct logged call's reply typed, or its parse error.
TYPED_REPLIES_SQL = f"""WITH {_DISTINCT_CALLS}{_parsed_calls_sql('distinct_calls')}
SELECT call_id, p_error AS error, p_kept AS kept, p_character AS "character", p_action AS action, p_roll AS roll,
       p_roll_type AS roll_type, p_party_risk AS party_risk, p_dm_hint AS dm_hint
FROM parsed"""

_ANNOTATED = f"WITH {_DISTINCT_CALLS}{_annotated_sql('distinct_calls')}"

# Calls of decodable messages, with the fixed fallback for failures.
FALLBACK_ANNOTATIONS_SQL = _ANNOTATED + """
SELECT call_id, "partition", "offset", fell_back, kept, "character", action, roll, roll_type, party_risk, dm_hint
FROM annotated"""

# Calls whose event survives the chatter filter.
KEPT_ANNOTATIONS_SQL = _ANNOTATED + """
SELECT call_id, "partition", "offset", "character", action, roll, roll_type, party_risk, dm_hint
FROM annotated WHERE kept"""

_INGEST_TS = "strftime(timezone('UTC', requested_at + to_milliseconds(latency_ms)), '%Y-%m-%dT%H:%M:%S.%fZ')"

# Enriched records of kept calls, stamped with request time plus latency.
ENRICHED_CALLS_SQL = _ANNOTATED + f"""
SELECT call_id, "partition", "offset", t AS event_time, session_id, campaign, coalesce(text, '') AS raw_text,
       "character", action, roll, roll_type, party_risk, dm_hint, {_INGEST_TS} AS ingest_ts
FROM annotated WHERE kept"""

_OUTCOMES = """, outcomes AS (
  SELECT *, CASE WHEN fell_back THEN 'failed' WHEN kept THEN 'enriched' ELSE 'dropped' END AS outcome,
         CASE WHEN p_error = 'call_failed' THEN call_error WHEN p_error = 'parse_failed' THEN 'parse_failed' END AS log_error,
         substring(coalesce(text, ''), 1, 60) AS snippet
  FROM annotated
)"""

# Per call: enriched, dropped or failed, with the reason and a snippet.
CALL_OUTCOMES_SQL = _ANNOTATED + _OUTCOMES + """
SELECT call_id, "partition", "offset", session_id, outcome, log_error AS error, snippet FROM outcomes"""

# Per session: calls, messages, outcomes and messages asked more than once.
SESSION_OUTCOMES_SQL = _ANNOTATED + _OUTCOMES + """
, per_message AS (
  SELECT session_id, topic, "partition", "offset", count(*) AS calls,
         count(*) FILTER (WHERE outcome = 'enriched') AS enriched,
         count(*) FILTER (WHERE outcome = 'dropped') AS dropped,
         count(*) FILTER (WHERE outcome = 'failed') AS failed
  FROM outcomes GROUP BY ALL
)
SELECT session_id, sum(calls)::BIGINT AS calls, count(*) AS messages, sum(enriched)::BIGINT AS enriched,
       sum(dropped)::BIGINT AS dropped, sum(failed)::BIGINT AS failed, count(*) FILTER (WHERE calls > 1) AS repeated
FROM per_message GROUP BY session_id"""

# Enriched records rebuilt from each message's latest logged reply.
REPROCESSED_REPLIES_SQL = f"WITH {_LATEST_CALLS}{_annotated_sql('latest_calls')}" + f"""
SELECT "partition", "offset", call_id, t AS event_time, session_id, campaign, coalesce(text, '') AS raw_text,
       "character", action, roll, roll_type, party_risk, dm_hint, {_INGEST_TS} AS ingest_ts
FROM annotated WHERE kept"""

# Stored replies by shape and by whether they parse.
REPLY_SHAPES_SQL = f"""WITH {_DISTINCT_CALLS}{_parsed_calls_sql('distinct_calls')}
, shaped AS (
  SELECT *, regexp_replace(reply, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g') AS r
  FROM parsed WHERE reply IS NOT NULL
)
SELECT CASE WHEN r = '' THEN 'empty' WHEN starts_with(r, '```') THEN 'fenced'
            WHEN starts_with(r, '{{') AND ends_with(r, '}}') THEN 'bare'
            WHEN contains(r, '{{') AND contains(r, '}}') THEN 'wrapped' ELSE 'none' END AS shape,
       p_error IS NULL AS parses, count(*) AS n
FROM shaped GROUP BY 1, 2"""


def _contexts_sql() -> str:
    return f"""WITH {_LATEST_CALLS}{_annotated_sql('latest_calls')}
, verdicts AS (SELECT "partition", "offset", kept FROM annotated),
ranked AS (
  SELECT d.*, coalesce(v.kept, false) AS is_kept,
         row_number() OVER (PARTITION BY d.session_id ORDER BY d."partition", d."offset") AS pos,
         count(*) FILTER (WHERE coalesce(v.kept, false)) OVER (PARTITION BY d.session_id
           ORDER BY d."partition", d."offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kpos
  FROM decoded d LEFT JOIN verdicts v ON d."partition" = v."partition" AND d."offset" = v."offset"
),
ranks AS (SELECT *, kpos - CASE WHEN is_kept THEN 1 ELSE 0 END AS kept_before FROM ranked),
seen AS (
  SELECT r."partition", r."offset", list({{'t': s.t, 'text': s.text}} ORDER BY s.pos) AS context_seen
  FROM ranks r JOIN ranks s ON r.session_id IS NOT DISTINCT FROM s.session_id AND s.pos BETWEEN r.pos - 5 AND r.pos - 1
  GROUP BY ALL
),
kept AS (
  SELECT r."partition", r."offset", list({{'t': s.t, 'text': s.text}} ORDER BY s.kpos) AS context_kept
  FROM ranks r JOIN ranks s ON r.session_id IS NOT DISTINCT FROM s.session_id AND s.is_kept
   AND s.kpos BETWEEN r.kept_before - 4 AND r.kept_before
  GROUP BY ALL
),
contexts AS (
  SELECT r."partition", r."offset", r.session_id, r.text,
         coalesce(seen.context_seen, []) AS context_seen, coalesce(kept.context_kept, []) AS context_kept
  FROM ranks r
  LEFT JOIN seen ON r."partition" = seen."partition" AND r."offset" = seen."offset"
  LEFT JOIN kept ON r."partition" = kept."partition" AND r."offset" = kept."offset"
)"""


# Previous five sentences of every decoded message: all, and those its latest call kept.
RECENT_CONTEXTS_SQL = _contexts_sql() + """
SELECT "partition", "offset", session_id, context_seen, context_kept FROM contexts"""


def _prompts_sql() -> str:
    from questlog.tasks import CLOSING_LINE, CONTEXT_PREFIX, SENTENCE_PREFIX, SENTENCE_SUFFIX, TABLETOP

    def quoted(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    return _contexts_sql() + f"""
SELECT "partition", "offset", context_kept AS context, {quoted(TABLETOP.instructions)} AS system,
       {quoted(CONTEXT_PREFIX)} || to_json(context_kept)::VARCHAR || chr(10)
       || {quoted(SENTENCE_PREFIX)} || coalesce(text, '') || {quoted(SENTENCE_SUFFIX)} || chr(10)
       || {quoted(CLOSING_LINE)} AS "user"
FROM contexts"""


# The model request of every decoded message, with its kept context.
PROMPTS_SQL = _prompts_sql()


def retry_annotation_diff(parsed_calls: DataFrame) -> DataFrame:
    """Messages asked more than once, with how many distinct verdicts, risk levels
    and outcomes their calls returned and whether all calls agree. Verdicts and outcomes
    have three values each, so only risk levels are collected as distinct values."""
    kept, error = F.col("p_kept"), F.col("p_error")

    def values(*found: Column) -> Column:
        return reduce(add, [F.max(F.coalesce(each, F.lit(False)).cast("bigint")) for each in found])

    per_message = parsed_calls.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("calls"),
        values(kept, ~kept, kept.isNull()).alias("verdicts"),
        F.count_distinct(F.coalesce(F.col("p_party_risk"), F.lit("\u0000null"))).alias("risk_levels"),
        values(error.isNull(), error == CALL_FAILED, error == PARSE_FAILED).alias("outcomes"),
    )
    repeated = per_message.filter(F.col("calls") > 1)
    agree = (F.col("verdicts") == 1) & (F.col("risk_levels") == 1) & (F.col("outcomes") == 1)
    return repeated.select("partition", "offset", "calls", "verdicts", "risk_levels", "outcomes", agree.alias("agree"))


# Messages asked more than once: distinct verdicts, risk levels and outcomes of their calls.
RETRY_DISAGREEMENTS_SQL = f"""WITH {_DISTINCT_CALLS}{_parsed_calls_sql('distinct_calls')}
, per_message AS (
  SELECT "partition", "offset", count(*) AS calls,
         count(DISTINCT coalesce(p_kept::VARCHAR, 'null')) AS verdicts,
         count(DISTINCT coalesce(p_party_risk, chr(0) || 'null')) AS risk_levels,
         count(DISTINCT coalesce(p_error, 'ok')) AS outcomes
  FROM parsed GROUP BY topic, "partition", "offset"
)
SELECT "partition", "offset", calls, verdicts, risk_levels, outcomes, verdicts = 1 AND risk_levels = 1 AND outcomes = 1 AS agree
FROM per_message WHERE calls > 1"""
