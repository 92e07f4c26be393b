"""Serving-side queries: documents, filters, search, counts, buckets and feeds.

A served document is a decoded enriched event plus ``ingest_time`` (its
``ingest_ts`` parsed as an instant) and ``ingest_date``. Aggregates here are
plain hash aggregates with map-side combining, so a hot session or a dominant
risk value never concentrates rows in one task. Feeds that number rows in a
global order use a range-partitioned sort, never a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.text import words
from questlog.operators.ordering import last_before, number_in_order, running_count
from questlog.functions.timecodes import bucket_start, interval_micros, iso_instant, offset_to_seconds, utc_date
from questlog.schemas import ENRICHED_FIELDS
from questlog.session import materialize

SERVED_OUT = ["partition", "offset", *ENRICHED_FIELDS, "ingest_time", "ingest_date"]
FEED_OUT = ["position", "partition", "offset", "session_id", "event_time", "character", "action", "party_risk", "dm_hint", "ingest_time"]
#: Risk levels, from the least to the worst.
RISKS = ("low", "medium", "high")
DEFAULT_SEARCH_FIELDS = ("raw_text", "action", "dm_hint")


def index_prepare(decoded: DataFrame) -> DataFrame:
    """Add ``ingest_time`` (null when ``ingest_ts`` does not parse) and its UTC date."""
    ingest_time = iso_instant(F.col("ingest_ts"))
    return decoded.withColumn("ingest_time", ingest_time).withColumn("ingest_date", utc_date(F.col("ingest_time")))


def _as_instant(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return iso_instant(F.lit(value))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def latest_instant(served: DataFrame) -> Column | None:
    """The latest ingest time of the documents: the default 'now' of a dashboard."""
    micros = served.agg(F.unix_micros(F.max("ingest_time"))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def time_range_filter(served: DataFrame, now=None, last: str = "60 minutes") -> DataFrame:
    """Documents with ``now - last <= ingest_time <= now``; null times never match.

    The dates are bounded too, so a served table opens only the days it needs.
    """
    now = latest_instant(served) if now is None else now
    if now is None:
        return served.limit(0)
    end = _as_instant(now)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(interval_micros(last)))
    days = F.col("ingest_date").between(utc_date(start), utc_date(end))
    return served.filter(days & F.col("ingest_time").between(start, end))


def field_filter(served: DataFrame, equals: dict) -> DataFrame:
    """Documents whose named columns equal a value or one of a list; exact match."""
    out = served
    for name, wanted in equals.items():
        values = list(wanted) if isinstance(wanted, (list, tuple, set)) else [wanted]
        out = out.filter(F.col(name).isin(values))
    return out


def text_search(served: DataFrame, terms: list[str], fields=None) -> DataFrame:
    """Documents where some term equals, ignoring case, a word of some field.

    A word is a maximal run of Unicode letters or digits. Terms with other
    characters match nothing. Each document is returned once, unranked.
    """
    fields = list(fields or DEFAULT_SEARCH_FIELDS)
    wanted = sorted({t.lower() for t in terms if t and all(ch.isalnum() for ch in t)})
    if not wanted:
        return served.limit(0)
    needles = F.array(*[F.lit(t) for t in wanted])
    hit = None
    for name in fields:
        term = F.arrays_overlap(words(F.col(name)), needles)
        term = F.coalesce(term, F.lit(False))
        hit = term if hit is None else hit | term
    return served.filter(hit)


def risk_distribution(served: DataFrame) -> DataFrame:
    """Documents per ``party_risk`` value (null is a value) and its share of all."""
    counts = served.groupBy("party_risk").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("party_risk", "n", (F.col("n") / total).alias("share"))


def events_over_time(served: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Documents per fixed-width bucket of ``ingest_time``, aligned to the epoch."""
    width = interval_micros(interval)
    return (
        served.filter(F.col("ingest_time").isNotNull())
        .groupBy(bucket_start(F.col("ingest_time"), width).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def events_over_time_by_risk(served: DataFrame, interval: str = "1 hour", by: tuple[str, ...] = ("party_risk",)) -> DataFrame:
    """Documents per bucket and ``party_risk`` value (or the values of ``by``), for stacked bars."""
    width = interval_micros(interval)
    return (
        served.filter(F.col("ingest_time").isNotNull())
        .groupBy(bucket_start(F.col("ingest_time"), width).alias("bucket_start"), *by)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def event_count(served: DataFrame) -> DataFrame:
    """All stored documents."""
    return served.agg(F.count(F.lit(1)).alias("n"))


def event_feed(served: DataFrame, by: str = "timestamp", limit: int | None = None) -> DataFrame:
    """Documents sorted by ``ingest_time`` (``by="timestamp"``) or by game time in
    seconds (``by="game"``), ties by session, partition, offset, nulls last, and
    numbered from 1. With ``limit`` only the first positions are returned.

    Numbering uses a range-partitioned sort and per-partition row counts
    (``number_in_order``) instead of moving every row into one window task.
    """
    if by == "timestamp":
        key = F.col("ingest_time")
    elif by == "game":
        key = offset_to_seconds(F.col("event_time"))
    else:
        raise ValueError("by must be 'timestamp' or 'game'")
    cols = [c for c in FEED_OUT if c != "position"]
    rows = served.select(*cols, key.alias("_key"))
    order = [F.col("_key").asc_nulls_last(), F.col("session_id").asc_nulls_last(), "partition", "offset"]
    if limit is not None:
        ranked = rows.orderBy(*order).limit(limit)
        w = Window.orderBy(*order)
        return ranked.withColumn("position", F.row_number().over(w).cast("bigint")).select(*FEED_OUT)
    return number_in_order(rows, order, "position").select(*FEED_OUT)


def served_dedup(served: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One document per group of copies (same session, event time and raw text):
    the latest ``ingest_time`` (null earliest), ties to the larger partition then
    offset, with the group size and the columns named in ``also``. A max over a struct is map-side combined, so a
    large group never gathers in one task."""
    ranked = F.struct(
        F.col("ingest_time").isNotNull().alias("_has"),
        F.col("ingest_time").alias("_it"),
        F.col("partition").alias("_p"),
        F.col("offset").alias("_o"),
        F.col("party_risk").alias("_risk"),
        *also,
    )
    keys = ["session_id", "event_time", "raw_text"]
    grouped = served.groupBy(*keys).agg(F.max(ranked).alias("_best"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("_best._p").alias("partition"),
        F.col("_best._o").alias("offset"),
        *keys,
        F.col("_best._risk").alias("party_risk"),
        F.col("_best._it").alias("ingest_time"),
        "copies",
        *[f"_best.{c}" for c in also],
    )


def high_risk_recent_feed(served: DataFrame, now=None, last: str = "60 minutes", campaign: str | None = None) -> DataFrame:
    """High-risk documents of the last minutes, numbered in ingest-time order."""
    recent = time_range_filter(served, now, last).filter(F.col("party_risk") == "high")
    if campaign is not None:
        recent = recent.filter(F.col("campaign") == campaign)
    return event_feed(recent, "timestamp")


def campaign_risk_breakdown(served: DataFrame) -> DataFrame:
    """Documents per campaign and risk level, with the level's share in the campaign."""
    counts = served.groupBy("campaign", "party_risk").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("campaign").agg(F.sum("n").alias("_total"))
    joined = counts.join(totals, counts["campaign"].eqNullSafe(totals["campaign"])).drop(totals["campaign"])
    return joined.select("campaign", "party_risk", "n", (F.col("n") / F.col("_total")).alias("share"))


def search_hits_over_time(served: DataFrame, terms: list[str], fields=None, interval: str = "1 hour") -> DataFrame:
    """Text-search hits per ingest-time bucket."""
    return events_over_time(text_search(served, terms, fields), interval)


def busiest_session(served: DataFrame):
    """The session with the most documents (ties to the smallest id)."""
    top = (
        served.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .count()
        .orderBy(F.desc("count"), "session_id")
        .first()
    )
    return None if top is None else top["session_id"]


def session_timeline(served: DataFrame, session_id: str | None = None) -> DataFrame:
    """One session's documents in game-time order (default: the busiest session)."""
    session_id = busiest_session(served) if session_id is None else session_id
    return event_feed(served.filter(F.col("session_id") == session_id), "game")


def active_sessions_approx(served: DataFrame) -> DataFrame:
    """Documents and distinct sessions per UTC day of ingest.

    The distinct count is computed in two phases: (day, session) pairs are
    deduplicated map-side, so the shuffle carries one row per pair and input
    partition, far fewer than the documents, and a hot session costs one row per
    partition. The count is exact, which bounds the estimate's error at zero.
    """
    dated = served.filter(F.col("ingest_time").isNotNull()).select(F.col("ingest_date").alias("day"), "session_id")
    documents = dated.groupBy("day").agg(F.count(F.lit(1)).alias("documents"))
    pairs = dated.filter(F.col("session_id").isNotNull()).distinct()
    sessions = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"))
    return documents.join(sessions, "day", "left").select(
        "day", "documents", F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions")
    )


# Reference SQL (DuckDB, over the served documents of SERVED_DOCUMENTS_SQL) -------

def _over_served(body: str, more: str = "") -> str:
    from questlog.sources.topic import SERVED_DOCUMENTS_SQL

    return f"WITH served AS ({SERVED_DOCUMENTS_SQL}){more}\n{body}"


# Documents per risk value and its share of all documents.
RISK_SHARES_SQL = _over_served("""
SELECT party_risk, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM served GROUP BY party_risk
""")

# Documents per one-hour bucket of ingest time, aligned to the epoch.
HOURLY_DOCUMENTS_SQL = _over_served("""
SELECT time_bucket(INTERVAL '1 hour', ingest_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start, count(*) AS n
FROM served WHERE ingest_time IS NOT NULL GROUP BY 1
""")

# Documents per one-hour bucket and risk value.
HOURLY_DOCUMENTS_BY_RISK_SQL = _over_served("""
SELECT time_bucket(INTERVAL '1 hour', ingest_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       party_risk, count(*) AS n
FROM served WHERE ingest_time IS NOT NULL GROUP BY 1, 2
""")

# Documents per one-hour bucket, campaign and risk value.
HOURLY_DOCUMENTS_BY_CAMPAIGN_SQL = _over_served("""
SELECT time_bucket(INTERVAL '1 hour', ingest_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       campaign, party_risk, count(*) AS n
FROM served WHERE ingest_time IS NOT NULL GROUP BY 1, 2, 3
""")

# All stored documents.
DOCUMENT_COUNT_SQL = _over_served("SELECT count(*) AS n FROM served")

# Documents per campaign and risk value, with the value's share within the campaign.
CAMPAIGN_RISK_SHARES_SQL = _over_served("""
SELECT campaign, party_risk, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign) AS share
FROM served GROUP BY campaign, party_risk
""")

# High-risk documents (exact match), all columns.
HIGH_RISK_DOCUMENTS_SQL = _over_served("SELECT * FROM served WHERE party_risk = 'high'")

# One document per group of copies: the latest ingest time, then the larger partition and offset.
LATEST_COPIES_SQL = _over_served("""
SELECT "partition", "offset", session_id, event_time, raw_text, party_risk, ingest_time, copies
FROM (
  SELECT *, count(*) OVER w AS copies,
         row_number() OVER (PARTITION BY session_id, event_time, raw_text
                            ORDER BY ingest_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM served
  WINDOW w AS (PARTITION BY session_id, event_time, raw_text)
) WHERE rn = 1
""")

# Documents and distinct sessions per UTC day of ingest.
DAILY_SESSIONS_SQL = _over_served("""
SELECT ingest_date AS day, count(*) AS documents, count(DISTINCT session_id) AS sessions
FROM served WHERE ingest_time IS NOT NULL GROUP BY 1
""")

# Documents in ingest-time order, numbered.
FEED_BY_TIME_SQL = _over_served("""
SELECT row_number() OVER (ORDER BY ingest_time NULLS LAST, session_id NULLS LAST, "partition", "offset") AS position,
       "partition", "offset", session_id, event_time, "character", action, party_risk, dm_hint, ingest_time
FROM served
""")

# Documents of the last 60 minutes before the latest ingest time.
RECENT_DOCUMENTS_SQL = _over_served("""
SELECT * FROM served
WHERE ingest_time BETWEEN (SELECT max(ingest_time) FROM served) - INTERVAL 60 MINUTE AND (SELECT max(ingest_time) FROM served)
""")

# High-risk documents of the last 60 minutes, numbered in ingest-time order.
RECENT_HIGH_RISK_FEED_SQL = _over_served("""
SELECT row_number() OVER (ORDER BY ingest_time NULLS LAST, session_id NULLS LAST, "partition", "offset") AS position,
       "partition", "offset", session_id, event_time, "character", action, party_risk, dm_hint, ingest_time
FROM served
WHERE party_risk = 'high'
  AND ingest_time BETWEEN (SELECT max(ingest_time) FROM served) - INTERVAL 60 MINUTE AND (SELECT max(ingest_time) FROM served)
""")


def _words_sql(column: str) -> str:
    return f"coalesce(regexp_split_to_array(lower({column}), '[^\\p{{L}}\\p{{N}}]+'), [])"


_SEARCH_HIT = " OR ".join(
    f"len(list_intersect({_words_sql(c)}, ['attacca', 'drago', 'furtività'])) > 0" for c in DEFAULT_SEARCH_FIELDS
)

# Documents holding the words attacca, furtività or drago in raw_text, action or dm_hint.
SEARCH_HITS_SQL = _over_served(f"SELECT * FROM served WHERE {_SEARCH_HIT}")

# Search hits per one-hour bucket of ingest time.
HOURLY_SEARCH_HITS_SQL = _over_served(f"""
SELECT time_bucket(INTERVAL '1 hour', ingest_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start, count(*) AS n
FROM served WHERE ingest_time IS NOT NULL AND ({_SEARCH_HIT}) GROUP BY 1
""")


def _seconds(column: str) -> str:
    from questlog.operators.messages import seconds_sql

    return seconds_sql(column)


# The busiest session's documents in game-time order.
BUSIEST_SESSION_TIMELINE_SQL = _over_served(
    f"""
SELECT row_number() OVER (ORDER BY {_seconds('event_time')} NULLS LAST, "partition", "offset") AS position,
       "partition", "offset", session_id, event_time, "character", action, party_risk, dm_hint, ingest_time
FROM served WHERE session_id = (SELECT session_id FROM busiest)
""",
    """, busiest AS (
  SELECT session_id FROM served WHERE session_id IS NOT NULL
  GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1
)""",
)

# Served documents without the derived ingest columns: the decoded enriched topic.
DECODED_ENRICHED_SQL = _over_served("""
SELECT "partition", "offset", event_time, session_id, campaign, raw_text, "character", action, roll,
       roll_type, party_risk, dm_hint, ingest_ts
FROM served
""")


def character_activity(served: DataFrame) -> DataFrame:
    """Per session and named character: documents, rolls, counts per roll type and
    the first and last game time in seconds. One hash aggregate, map-side combined."""
    seconds = offset_to_seconds(F.col("event_time"))
    named = served.filter(F.col("character").isNotNull() & (F.col("character") != ""))

    def of_type(kind: str):
        return F.count(F.when(F.col("roll_type") == kind, 1))

    return named.groupBy("session_id", "character").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("roll").alias("rolls"),
        of_type("attack").alias("attacks"),
        of_type("skill").alias("skills"),
        of_type("saving_throw").alias("saving_throws"),
        of_type("damage").alias("damage"),
        of_type("other").alias("other"),
        F.min(seconds).alias("first_seconds"),
        F.max(seconds).alias("last_seconds"),
    )


def session_risk_trend(served: DataFrame, window_s: int = 600) -> DataFrame:
    """Per session and game-time window of ``window_s`` seconds: documents, high-risk
    documents and their share, so a rising danger shows per session."""
    seconds = offset_to_seconds(F.col("event_time"))
    timed = served.filter(seconds.isNotNull()).withColumn("window_start_s", F.floor(seconds / window_s) * window_s)
    counts = timed.groupBy("session_id", F.col("window_start_s").cast("bigint").alias("window_start_s")).agg(
        F.count(F.lit(1)).alias("documents"), F.count(F.when(F.col("party_risk") == "high", 1)).alias("high")
    )
    return counts.withColumn("high_share", F.col("high") / F.col("documents"))


def session_recap(served: DataFrame, pause_s: int = 30) -> DataFrame:
    """Each session's scenes: when they happened, who acted, what they did, the worst risk.

    A scene ends where no event follows for over ``pause_s`` seconds of game time.
    Scenes are found over the distinct times of a session, far fewer than its
    events. Republished events count once; those without a session or a readable
    time are left out. ``actions`` are in game order, repeats included.
    """
    events = served_dedup(served, also=("character", "action")).withColumn("s", offset_to_seconds(F.col("event_time")))
    events = materialize(events.dropna(subset=["session_id", "s"]))
    times = last_before(events.select("session_id", "s").distinct(), "session_id", [], "s", F.col("s"), "_before")
    opens = F.col("_before").isNull() | F.coalesce(F.try_subtract("s", "_before") > pause_s, F.lit(True))
    scenes = running_count(times.withColumn("_opens", opens), "session_id", [], "s", "scene", flag=F.col("_opens"))
    said = F.when(F.col("action") != "", F.struct("s", "partition", "offset", "action"))
    risk = F.array_position(F.array(*map(F.lit, RISKS)), F.col("party_risk"))
    return events.join(scenes.select("session_id", "s", "scene"), ["session_id", "s"]).groupBy("session_id", "scene").agg(
        F.min("s").alias("start_s"),
        F.max("s").alias("end_s"),
        F.count(F.lit(1)).alias("events"),
        F.sort_array(F.collect_set(F.when(F.col("character") != "", F.col("character")))).alias("characters"),
        F.transform(F.sort_array(F.collect_list(said)), lambda a: a["action"]).alias("actions"),
        F.get(F.array(*map(F.lit, RISKS)), (F.max(F.when(risk > 0, risk)) - 1).cast("int")).alias("worst_risk"),
    )


# Scenes of each session, split where game time pauses for over 30 seconds.
SESSION_SCENES_SQL = _over_served(f"""
SELECT session_id, scene, min(s) AS start_s, max(s) AS end_s, count(*) AS events,
       coalesce(list_sort(list(DISTINCT "character") FILTER (WHERE "character" <> '')), []) AS characters,
       coalesce(list(action ORDER BY s, "partition", "offset") FILTER (WHERE action <> ''), []) AS actions,
       CASE max(CASE party_risk WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END)
            WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' END AS worst_risk
FROM (
  SELECT *, sum(CASE WHEN s - before <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY session_id ORDER BY s, "partition", "offset") AS scene
  FROM (SELECT *, lag(s) OVER (PARTITION BY session_id ORDER BY s, "partition", "offset") AS before FROM timed)
) GROUP BY session_id, scene
""", f""", latest AS (
  SELECT *, {_seconds('event_time')} AS s FROM served
  QUALIFY row_number() OVER (PARTITION BY session_id, event_time, raw_text
                             ORDER BY ingest_time DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
), timed AS (SELECT * FROM latest WHERE session_id IS NOT NULL AND s IS NOT NULL)""")

# Documents per session and named character, by roll type, with the game-time span.
CHARACTER_ACTIVITY_SQL = _over_served(f"""
SELECT session_id, "character", count(*) AS documents, count(roll) AS rolls,
       count(*) FILTER (WHERE roll_type = 'attack') AS attacks,
       count(*) FILTER (WHERE roll_type = 'skill') AS skills,
       count(*) FILTER (WHERE roll_type = 'saving_throw') AS saving_throws,
       count(*) FILTER (WHERE roll_type = 'damage') AS damage,
       count(*) FILTER (WHERE roll_type = 'other') AS other,
       min({_seconds('event_time')}) AS first_seconds, max({_seconds('event_time')}) AS last_seconds
FROM served WHERE "character" IS NOT NULL AND "character" <> ''
GROUP BY session_id, "character"
""")

# Documents and high-risk share per session and ten-minute game-time window.
SESSION_RISK_TREND_SQL = _over_served(f"""
SELECT session_id, (floor({_seconds('event_time')} / 600) * 600)::BIGINT AS window_start_s,
       count(*) AS documents, count(*) FILTER (WHERE party_risk = 'high') AS high,
       count(*) FILTER (WHERE party_risk = 'high') / count(*) AS high_share
FROM served WHERE {_seconds('event_time')} IS NOT NULL
GROUP BY 1, 2
""")
