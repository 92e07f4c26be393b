"""Operational audits: model calls, outcomes, costs, outages and stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.jsonvals import json_object
from questlog.functions.text import strip_space
from questlog.functions.timecodes import bucket_start, utc_date
from questlog.operators.ordering import number_in_order
from questlog.operators.replies import parsed_reply
from questlog.sources.topic import classify_messages

HOUR_MICROS = 3_600_000_000

# Values the model is asked to use for the two enumerated annotation fields.
RISK_VALUES = ["low", "medium", "high", "unknown"]
ROLL_TYPE_VALUES = ["attack", "skill", "saving_throw", "damage", "other"]


def _distinct_calls(calls: DataFrame) -> DataFrame:
    # Rows that share a call_id are identical copies of one logged call.
    return calls.dropDuplicates(["call_id"])


def session_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per session: calls, distinct messages, outcome counts and repeated messages.

    Calls are first combined per message, then per session, so both shuffles are
    map-side combined.
    """
    per_message = outcomes.groupBy("session_id", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("outcome") == "enriched", 1)).alias("enriched"),
        F.count(F.when(F.col("outcome") == "dropped", 1)).alias("dropped"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
    )
    return per_message.groupBy("session_id").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("enriched").cast("bigint").alias("enriched"),
        F.sum("dropped").cast("bigint").alias("dropped"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.when(F.col("calls") > 1, 1)).alias("repeated"),
    )


def model_outage_report(calls: DataFrame, min_calls: int = 20) -> DataFrame:
    """Hourly call and failure counts, and outages: maximal runs of consecutive
    failed calls (by request time, then call id) with at least ``min_calls`` calls.

    Runs are found as islands: numbering all calls and the failed calls in the
    same order, consecutive failures share ``position - failed_position``.
    """
    distinct = _distinct_calls(calls).select(
        "call_id", "requested_at", F.col("error").isNotNull().alias("failed")
    )
    hour = bucket_start(F.col("requested_at"), HOUR_MICROS)
    hourly = distinct.groupBy(hour.alias("start")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("failed"), 1)).alias("failed")
    )
    hours = hourly.select(
        F.lit("hour").alias("kind"),
        "start",
        F.timestamp_micros(F.unix_micros("start") + HOUR_MICROS).alias("end"),
        "calls",
        "failed",
    )
    order = ["requested_at", "call_id"]
    numbered = number_in_order(distinct, order, "_pos")
    failed = number_in_order(numbered.filter(F.col("failed")), order, "_fpos")
    runs = failed.groupBy((F.col("_pos") - F.col("_fpos")).alias("_island")).agg(
        F.min("requested_at").alias("start"),
        F.max("requested_at").alias("end"),
        F.count(F.lit(1)).alias("calls"),
    )
    outages = runs.filter(F.col("calls") >= min_calls).select(
        F.lit("outage").alias("kind"), "start", "end", "calls", F.col("calls").alias("failed")
    )
    return hours.unionByName(outages)


def model_latency_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact call counts and approximate p50, p90 and p99 latency per model and UTC day.

    ``percentile_approx`` keeps a bounded summary per group (relative rank error
    ``1 / accuracy``) and returns values that occur in the group.
    """
    distinct = _distinct_calls(calls)
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    grouped = distinct.groupBy("model", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), quantiles.alias("_q")
    )
    return grouped.select(
        "model",
        "day",
        "calls",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def reply_shape(reply) -> F.Column:
    r = strip_space(reply)
    return (
        F.when(r == "", F.lit("empty"))
        .when(r.startswith("```"), F.lit("fenced"))
        .when(r.startswith("{") & r.endswith("}"), F.lit("bare"))
        .when(r.contains("{") & r.contains("}"), F.lit("wrapped"))
        .otherwise(F.lit("none"))
    )


def reply_shape_counts(calls: DataFrame) -> DataFrame:
    """Stored replies by shape (empty, fenced, bare, wrapped, none) and whether they parse."""
    replies = _distinct_calls(calls).filter(F.col("reply").isNotNull())
    parsed = parsed_reply(F.when(F.col("error").isNull(), F.col("reply")))
    shaped = replies.select(reply_shape(F.col("reply")).alias("shape"), parsed["error"].isNull().alias("parses"))
    return shaped.groupBy("shape", "parses").agg(F.count(F.lit(1)).alias("n"))


def model_cost_per_session(calls: DataFrame, price_in: float, price_out: float) -> DataFrame:
    """Calls, failures, token sums and cost per session at prices per million tokens."""
    per_session = _distinct_calls(calls).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
    )
    cost = (F.col("input_tokens") * F.lit(float(price_in)) + F.col("output_tokens") * F.lit(float(price_out))) / 1_000_000
    return per_session.withColumn("cost", cost.cast("double"))


def annotation_domain_audit(feed: DataFrame) -> DataFrame:
    """Counts of stored values outside the asked-for domains of ``party_risk``,
    ``roll_type`` and ``roll``, as compact JSON text (``missing`` for absent keys).

    A roll is in its domain if it is null or a number without fraction or exponent.
    """
    text = F.col("value").cast("string")
    objects = classify_messages(feed).filter(F.col("reason").isNull())
    objects = objects.select(json_object(text, ["party_risk", "roll_type", "roll"]).alias("_written"), F.try_parse_json(text).alias("_obj"))

    def element(name):
        return F.try_variant_get("_obj", f"$.{name}", "variant")

    def is_string(name):
        return F.coalesce(F.schema_of_variant(element(name)) == "STRING", F.lit(False))

    def written(name):
        return F.col(f"_written.{name}")

    def outside(name, valid):
        # Numbers keep their digits; strings get their quotes back.
        shown = F.when(is_string(name), F.to_json(element(name))).otherwise(F.coalesce(written(name), F.lit("null")))
        value = F.when(element(name).isNull(), F.lit("missing")).otherwise(shown)
        return F.struct(F.lit(name).alias("field"), F.when(~F.coalesce(valid, F.lit(False)), value).alias("value"))

    whole = ~is_string("roll") & written("roll").rlike(r"^-?[0-9]+\z")
    stacked = F.array(
        outside("party_risk", is_string("party_risk") & written("party_risk").isin(RISK_VALUES)),
        outside("roll_type", is_string("roll_type") & written("roll_type").isin(ROLL_TYPE_VALUES)),
        outside("roll", F.is_variant_null(element("roll")) | whole),
    )
    exploded = objects.select(F.explode(stacked).alias("_a")).select("_a.field", "_a.value")
    return exploded.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB, tables registered as views by name) ---------------------

# Calls, failures, token sums and cost per session at 1 and 5 per million tokens.
def session_cost_sql(price_in: float = 1.0, price_out: float = 5.0) -> str:
    return f"""
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM model_calls)
SELECT session_id, count(*) AS calls, count(error) AS failed,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       (coalesce(sum(input_tokens), 0) * {float(price_in)} + coalesce(sum(output_tokens), 0) * {float(price_out)}) / 1000000 AS cost
FROM calls GROUP BY session_id
"""


SESSION_COST_SQL = session_cost_sql()

# Hourly calls and failures, and runs of at least 20 consecutive failed calls.
OUTAGES_SQL = """
WITH calls AS (SELECT DISTINCT ON (call_id) call_id, requested_at, error IS NOT NULL AS failed FROM model_calls),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY requested_at, call_id) AS pos,
         row_number() OVER (PARTITION BY failed ORDER BY requested_at, call_id) AS fpos
  FROM calls
),
runs AS (
  SELECT min(requested_at) AS start, max(requested_at) AS "end", count(*) AS calls
  FROM numbered WHERE failed GROUP BY pos - fpos
)
SELECT 'hour' AS kind, time_bucket(INTERVAL '1 hour', requested_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS start,
       time_bucket(INTERVAL '1 hour', requested_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL '1 hour' AS "end",
       count(*) AS calls, count(*) FILTER (WHERE failed) AS failed
FROM calls GROUP BY 2, 3
UNION ALL
SELECT 'outage', start, "end", calls, calls FROM runs WHERE calls >= 20
"""

# Stored annotation values outside the asked-for domains, as compact JSON text.
DOMAIN_OUTLIERS_SQL = """
WITH m AS (SELECT try(decode(value)) AS txt FROM enriched_feed),
o AS (SELECT txt::JSON AS obj FROM m WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'),
v AS (
  SELECT 'party_risk' AS field, obj->'party_risk' AS j, json_keys(obj) AS keys FROM o
  UNION ALL SELECT 'roll_type', obj->'roll_type', json_keys(obj) FROM o
  UNION ALL SELECT 'roll', obj->'roll', json_keys(obj) FROM o
),
checked AS (
  SELECT field, CASE WHEN NOT list_contains(keys, field) THEN 'missing' ELSE j::VARCHAR END AS value,
         CASE WHEN NOT list_contains(keys, field) THEN false
              WHEN field = 'party_risk' THEN json_type(j) = 'VARCHAR' AND json_extract_string(j, '$') IN ('low', 'medium', 'high', 'unknown')
              WHEN field = 'roll_type' THEN json_type(j) = 'VARCHAR' AND json_extract_string(j, '$') IN ('attack', 'skill', 'saving_throw', 'damage', 'other')
              ELSE json_type(j) IN ('NULL', 'BIGINT', 'UBIGINT') END AS valid
  FROM v
)
SELECT field, value, count(*) AS n FROM checked WHERE NOT valid GROUP BY field, value
"""
