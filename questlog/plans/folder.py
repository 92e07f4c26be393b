"""Every query of the library, run over a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns the result DataFrame. Jobs that write also
say where to; the others do not act on their result. Parameters that a query accepts are keyword arguments with the defaults a
dashboard or job would use. Sessions are pinned to UTC because days, hours and
rendered instants are UTC.

Tables: ``raw_messages`` and ``enriched_feed`` are topic rows; ``model_calls`` logs
one row per model request; ``transcript_lines`` holds transcript files line by
line; ``recordings`` lists media files; ``transcribe_requests`` and
``session_catalog`` describe requested transcriptions and registered sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from questlog.models import KeywordModel, Model
from questlog.operators import audits, characters, dashboard, messages, replay, replies, transcribe
from questlog.operators.enrich import model_enrich as fold
from questlog.plans import jobs
from questlog.session import read_table, run_dir, use_utc
from questlog.sources import media, publish, topic, transcripts
from questlog.tasks import TABLETOP

ANNOTATION_OUT = ["error", "kept", "character", "action", "roll", "roll_type", "party_risk", "dm_hint"]
ENRICH_OUT = ["partition", "offset", "session_id", "context", *ANNOTATION_OUT]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(use_utc(spark), folder, "raw_messages")


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return topic.event_decode(_raw(spark, folder))


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(use_utc(spark), folder, "model_calls")


# Raw topic ------------------------------------------------------------------


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages decoded into event fields; undecodable ones left out."""
    return _decoded(spark, folder).select("partition", "offset", "timestamp", "t", "text", "session_id", "campaign")


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages that are not one JSON object, with the reason."""
    return topic.message_rejects(_raw(spark, folder)).select("partition", "offset", "timestamp", "reason", "raw")


def arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session arrival position of every decoded message."""
    return messages.arrival_order(_decoded(spark, folder)).select("partition", "offset", "session_id", "position")


def offset_to_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded message's game time in whole seconds."""
    return messages.seconds_of(_decoded(spark, folder)).select("partition", "offset", "t", "seconds")


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose game time steps back within their session."""
    return messages.out_of_order_events(_decoded(spark, folder))


def key_session_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose transport key is not their session."""
    return messages.key_session_mismatch(_decoded(spark, folder))


def raw_duplicate_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages repeated byte for byte by a producer retry."""
    return messages.raw_duplicate_sends(_raw(spark, folder))


# Stored model calls ----------------------------------------------------------


def _parsed_calls(spark: SparkSession, folder: str) -> DataFrame:
    return replies.reply_parse(_calls(spark, folder))


def reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct logged call's reply, typed, or its parse error."""
    parsed = _parsed_calls(spark, folder)
    return parsed.select("call_id", *[F.col("p_" + c).alias(c) for c in ANNOTATION_OUT])


def _annotated(spark: SparkSession, folder: str) -> DataFrame:
    return replies.error_fallback(_parsed_calls(spark, folder), _decoded(spark, folder), TABLETOP)


def error_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Every call of a decodable message, with the fallback applied to failures."""
    return _annotated(spark, folder).select(
        "call_id", "partition", "offset", "fell_back", "kept", "character", "action", "roll", "roll_type", "party_risk", "dm_hint"
    )


def relevance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose event survives the chatter filter."""
    return replies.relevance_filter(_annotated(spark, folder)).select(
        "call_id", "partition", "offset", "character", "action", "roll", "roll_type", "party_risk", "dm_hint"
    )


def enriched_project(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched record of every kept call, stamped with request time plus latency."""
    kept = replies.relevance_filter(_annotated(spark, folder))
    out = replies.enriched_project(kept, replies.call_clock())
    return out.select("call_id", "partition", "offset", "event_time", "session_id", "campaign", "raw_text",
                      "character", "action", "roll", "roll_type", "party_risk", "dm_hint", "ingest_ts")


def outcome_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per call: enriched, dropped or failed, with the reason and a snippet; written to
    ``out`` and read back. The run's three counts go beside it, to ``<out>-counts``."""
    out, counts = out or run_dir(spark, "outcomes"), Observation("outcomes")
    log = replies.outcome_log(_annotated(spark, folder), counts)
    log = log.select("call_id", "partition", "offset", "session_id", "outcome", "error", "snippet")
    log.write.mode("overwrite").parquet(out)
    found = {"enriched": 0, "dropped": 0, "failed": 0} | counts.get
    spark.createDataFrame([found], "enriched long, dropped long, failed long").write.mode("overwrite").json(out.rstrip("/") + "-counts")
    return spark.read.parquet(out)


def stored_reply_reprocess(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Enriched events rebuilt from each message's latest stored reply, no model
    called, written to ``table`` (default: a fresh folder under the checkpoint
    folder) and read back."""
    table = table or run_dir(spark, "stored-reply-reprocess")
    return jobs.stored_reply_reprocess_job(_raw(spark, folder), _calls(spark, folder), table)


def enriched_publish(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Reprocessed enriched events published as JSON topic rows, read back from the sink."""
    sink = sink or run_dir(spark, "enriched-publish")
    enriched = stored_reply_reprocess(spark, folder, sink + "-source")
    publish.enriched_publish(enriched, sink)
    return spark.read.parquet(sink).select("partition", "offset", "key", "value")


def _latest_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each message's latest call kept it (enriched or failed); only the
    latest calls are parsed."""
    calls = _calls(spark, folder)
    chosen = calls.join(replies.latest_call(calls).select("call_id"), "call_id", "left_semi")
    log = replies.outcome_log(replies.error_fallback(replies.reply_parse(chosen), _decoded(spark, folder), TABLETOP))
    return log.select("partition", "offset", F.col("outcome").isin("enriched", "failed").alias("kept"))


def context_window(spark: SparkSession, folder: str) -> DataFrame:
    """Previous five sentences of every decoded message: all of them, and kept ones."""
    out = messages.context_window(_decoded(spark, folder), kept=_latest_outcome(spark, folder))
    return out.select("partition", "offset", "session_id", "context_seen", "context_kept")


def prompt_build(spark: SparkSession, folder: str) -> DataFrame:
    """The model request of every decoded message, with its kept context."""
    with_context = messages.context_window(_decoded(spark, folder), kept=_latest_outcome(spark, folder))
    out = messages.prompt_build(with_context.withColumnRenamed("context_kept", "context"))
    return out.select("partition", "offset", "context", "system", "user")


def session_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: calls, messages, outcomes and repeated calls."""
    return audits.session_outcome_summary(replies.outcome_log(_annotated(spark, folder)))


def model_outage_report(spark: SparkSession, folder: str, min_calls: int = 20) -> DataFrame:
    """Hourly failure shares and runs of consecutive failed calls."""
    return audits.model_outage_report(_calls(spark, folder), min_calls=min_calls)


def model_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency quantiles per model and day."""
    return audits.model_latency_quantiles(_calls(spark, folder))


def reply_shape_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored replies counted by shape and by whether they parse."""
    return audits.reply_shape_counts(_calls(spark, folder))


def model_cost_per_session(
    spark: SparkSession, folder: str, price_in: float = 1.0, price_out: float = 5.0
) -> DataFrame:
    """Estimated model cost per session at the given prices per million tokens."""
    return audits.model_cost_per_session(_calls(spark, folder), price_in, price_out)


# The model fold --------------------------------------------------------------


def model_enrich(spark: SparkSession, folder: str, model: Model | None = None) -> DataFrame:
    """Every decoded message annotated by one model call with its kept context."""
    annotated = fold(_decoded(spark, folder), model or KeywordModel(), TABLETOP, context="kept")
    return annotated.select(*ENRICH_OUT)


def model_enrich_seen(spark: SparkSession, folder: str, model: Model | None = None) -> DataFrame:
    """Every decoded message annotated with the previous five sentences seen."""
    annotated = fold(_decoded(spark, folder), model or KeywordModel(), TABLETOP, context="seen")
    return annotated.select(*ENRICH_OUT)


def enrichment_backfill(
    spark: SparkSession, folder: str, table: str | None = None, model: Model | None = None
) -> DataFrame:
    """Enriched events with the model asked only where no stored answer can be used,
    written to ``table`` and read back."""
    table = table or run_dir(spark, "enrichment-backfill")
    return jobs.enrichment_backfill(_raw(spark, folder), _calls(spark, folder), model or KeywordModel(), table)


def model_switch_compare(spark: SparkSession, folder: str, candidate: Model | None = None) -> DataFrame:
    """A candidate model's annotations counted against the answers on record."""
    annotated = fold(_decoded(spark, folder), candidate or KeywordModel(), TABLETOP, carry=["topic"])
    return replies.model_switch_compare(annotated, replies.stored_answers(_calls(spark, folder)))


# Served documents --------------------------------------------------------------


def _served(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(use_utc(spark), folder, "enriched_feed")
    return dashboard.index_prepare(topic.enriched_decode(feed))


def enriched_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched topic decoded as a batch (the stream form is in ``streaming``)."""
    feed = read_table(use_utc(spark), folder, "enriched_feed")
    return topic.enriched_decode(feed).drop("topic", "timestamp")


def index_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Served documents: decoded enriched events with their ingest instant and date."""
    return _served(spark, folder).select(*dashboard.SERVED_OUT)


def time_range_filter(spark: SparkSession, folder: str, now=None, last: str = "60 minutes") -> DataFrame:
    """Served documents of the last minutes before ``now`` (default: the latest document)."""
    served = _served(spark, folder)
    return dashboard.time_range_filter(served, now, last).select(*dashboard.SERVED_OUT)


def field_filter(spark: SparkSession, folder: str, equals: dict | None = None) -> DataFrame:
    """Served documents whose fields equal the given values (default: high risk)."""
    served = _served(spark, folder)
    return dashboard.field_filter(served, equals if equals is not None else {"party_risk": "high"}).select(
        *dashboard.SERVED_OUT
    )


def text_search(spark: SparkSession, folder: str, terms=("attacca", "furtività", "drago"), fields=None) -> DataFrame:
    """Served documents holding any of the words, ignoring case."""
    served = _served(spark, folder)
    return dashboard.text_search(served, list(terms), fields).select(*dashboard.SERVED_OUT)


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per party_risk value and its share."""
    return dashboard.risk_distribution(_served(spark, folder))


def events_over_time(spark: SparkSession, folder: str, interval: str = "1 hour") -> DataFrame:
    """Documents per ingest-time bucket."""
    return dashboard.events_over_time(_served(spark, folder), interval)


def events_over_time_by_risk(spark: SparkSession, folder: str, interval: str = "1 hour") -> DataFrame:
    """Documents per ingest-time bucket and party_risk value."""
    return dashboard.events_over_time_by_risk(_served(spark, folder), interval)


def event_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of stored documents."""
    return dashboard.event_count(_served(spark, folder))


def event_feed(spark: SparkSession, folder: str, by: str = "timestamp", limit: int | None = None) -> DataFrame:
    """Stored documents in ingest-time or game-time order, numbered."""
    return dashboard.event_feed(_served(spark, folder), by, limit)


def served_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One document per republished event: the latest annotation."""
    return dashboard.served_dedup(_served(spark, folder))


def high_risk_recent_feed(
    spark: SparkSession, folder: str, now=None, last: str = "60 minutes", campaign: str | None = None
) -> DataFrame:
    """High-risk documents of the last minutes, in time order."""
    return dashboard.high_risk_recent_feed(_served(spark, folder), now, last, campaign)


def campaign_risk_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per campaign and risk level, with each level's share."""
    return dashboard.campaign_risk_breakdown(_served(spark, folder))


def search_hits_over_time(
    spark: SparkSession, folder: str, terms=("attacca", "furtività", "drago"), fields=None, interval: str = "1 hour"
) -> DataFrame:
    """Text-search hits per ingest-time bucket."""
    return dashboard.search_hits_over_time(_served(spark, folder), list(terms), fields, interval)


def session_timeline(spark: SparkSession, folder: str, session_id: str | None = None) -> DataFrame:
    """One session's documents in game-time order (default: the busiest session)."""
    return dashboard.session_timeline(_served(spark, folder), session_id)


def active_sessions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and approximate distinct sessions per day."""
    return dashboard.active_sessions_approx(_served(spark, folder))


def annotation_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored annotation values outside the domains the model is asked to use."""
    feed = read_table(use_utc(spark), folder, "enriched_feed")
    return audits.annotation_domain_audit(feed)


def serving_rebuild(spark: SparkSession, folder: str, table: str | None = None, model: Model | None = None) -> DataFrame:
    """Every raw message reprocessed into one clean served table, read back."""
    table = table or run_dir(spark, "serving-rebuild")
    return jobs.serving_rebuild(_raw(spark, folder), model or KeywordModel(), table)


# Transcripts, recordings and replay ----------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(use_utc(spark), folder, "transcript_lines")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(use_utc(spark), folder, "session_catalog")


def transcript_scan(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Utterances of the stored transcript lines, numbered per session. Lines that are no
    JSON object are written to ``rejects`` with their path and line number."""
    utterances, bad = transcripts.transcript_scan(_lines(spark, folder), with_rejects=True)
    bad.write.mode("overwrite").json(rejects or run_dir(spark, "transcript-rejects"))
    return utterances.select("session_id", "seq", "path", "line_no", "t", "text")


def transcript_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per transcript file: lines, blanks, rejects, repeats, backward times, long texts."""
    return transcripts.transcript_profile(_lines(spark, folder)).select(
        "path", "session_id", "lines", "blank", "rejected", "repeats", "backwards", "over_60"
    )


def transcript_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scanned utterances written as one JSON Lines file per session, read back."""
    out = out or run_dir(spark, "transcript-write")
    transcripts.transcript_write(transcripts.transcript_scan(_lines(spark, folder)), out)
    return transcripts.read_written_transcripts(spark, out)


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return replay.event_envelope(transcripts.transcript_scan(_lines(spark, folder)), _catalog(spark, folder))


def event_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned utterances wrapped as raw events with session and campaign."""
    return _envelopes(spark, folder).select("session_id", "seq", "t", "text", "campaign")


def replay_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Wait and release time of every replayed event at its session's speed."""
    scheduled = replay.replay_schedule(_envelopes(spark, folder), _catalog(spark, folder))
    return scheduled.select("session_id", "seq", "wait_s", "release_s")


def replay_duration_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Events, last release time and backward steps per replayed session."""
    scheduled = replay.replay_schedule(_envelopes(spark, folder), _catalog(spark, folder))
    return replay.replay_duration_by_session(scheduled)


def event_publish(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Replayed events published as topic rows keyed by session, read back."""
    sink = sink or run_dir(spark, "event-publish")
    publish.event_publish(_envelopes(spark, folder), sink)
    return spark.read.parquet(sink).select("session_id", "seq", "key", "value")


def transcript_replay_job(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Stored transcripts replayed as a keyed topic with release times."""
    sink = sink or run_dir(spark, "transcript-replay")
    rows, _ = jobs.transcript_replay_job(_lines(spark, folder), _catalog(spark, folder), sink)
    return rows


def transcript_enrich_batch(spark: SparkSession, folder: str, model: Model | None = None) -> DataFrame:
    """Stored transcripts enriched in batch, without a topic."""
    return jobs.transcript_enrich_batch(_lines(spark, folder), _catalog(spark, folder), model or KeywordModel())


def _recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(use_utc(spark), folder, "recordings")


def media_transcribe(spark: SparkSession, folder: str, lang: str = "it") -> DataFrame:
    """Segments of every recording, read from its stored recogniser output."""
    return media.media_transcribe(_recordings(spark, folder), media.recognizer_json_loader, lang)


def seconds_to_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Every recogniser segment's start formatted as HH:MM:SS."""
    transcribed = media.media_transcribe(_recordings(spark, folder))
    return transcribe.segment_offsets(transcribed)


def segments_to_utterances(spark: SparkSession, folder: str) -> DataFrame:
    """Timed, stripped utterances of every recording."""
    transcribed = media.media_transcribe(_recordings(spark, folder))
    return transcribe.segments_to_utterances(transcribed).select("path", "position", "session_id", "t", "text")


def clip_range(spark: SparkSession, folder: str, rebase: bool = True) -> DataFrame:
    """Utterances of each requested recording inside the request's time span."""
    requests = read_table(use_utc(spark), folder, "transcribe_requests")
    utterances = transcribe.segments_to_utterances(media.media_transcribe(_recordings(spark, folder)))
    return transcribe.clip_range(utterances, requests, rebase).select("request_id", "position", "t", "text")


def transcription_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Requested recordings transcribed, clipped and written as JSON Lines transcripts to
    ``out``; failed requests with their reasons go to ``<out>-failed``."""
    out = out or run_dir(spark, "transcription")
    requests = read_table(use_utc(spark), folder, "transcribe_requests")
    rows, failures = jobs.transcription_job(requests, _recordings(spark, folder), out)
    failures.write.mode("overwrite").json(out.rstrip("/") + "-failed")
    return rows.select("request_id", "seq", "session_id", "t", "text")


def recording_to_events(
    spark: SparkSession, folder: str, out: str | None = None, model: Model | None = None
) -> DataFrame:
    """Requested recordings turned into enriched events; transcripts are written to
    ``out``, failed requests with their reasons beside it, to ``<out>-failed``."""
    out = out or run_dir(spark, "recording-events")
    requests = read_table(use_utc(spark), folder, "transcribe_requests")
    events, failures = jobs.recording_to_events(
        requests, _recordings(spark, folder), _catalog(spark, folder), model or KeywordModel(), out
    )
    failures.write.mode("overwrite").json(out.rstrip("/") + "-failed")
    return events


# Reference SQL (DuckDB) for the fold with the keyword model --------------------
# With ``KeywordModel`` a sentence is kept exactly when it holds an ASCII number,
# so the kept context can be stated as a join on ranks of kept sentences.


_HAS_NUMBER = "regexp_extract(text, '[0-9]+') <> ''"


def _keyword_fold_sql(context: str, events: str = topic.DECODED_EVENTS_SQL, kept: str = _HAS_NUMBER) -> str:
    source_rank, target_rank, sources = (
        ("kpos", "kept_before", "ranked WHERE kept") if context == "kept" else ("pos", "pos - 1", "ranked")
    )
    return f"""
WITH decoded AS ({events}),
ranked AS (
  SELECT *, regexp_extract(text, '[0-9]+') AS num,
         {kept} AS kept,
         row_number() OVER (PARTITION BY session_id ORDER BY "partition", "offset") AS pos,
         count(*) FILTER (WHERE {kept}) OVER (PARTITION BY session_id
           ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kpos_incl
  FROM decoded
),
ranks AS (SELECT *, kpos_incl - CASE WHEN kept THEN 1 ELSE 0 END AS kept_before, kpos_incl AS kpos FROM ranked),
ctx AS (
  SELECT r."partition", r."offset",
         list({{'t': s.t, 'text': s.text}} ORDER BY s.{source_rank}) AS context
  FROM ranks r JOIN (SELECT * FROM ranks WHERE {'kept' if context == 'kept' else 'true'}) s
    ON r.session_id IS NOT DISTINCT FROM s.session_id
   AND s.{source_rank} BETWEEN r.{target_rank} - 4 AND r.{target_rank}
  GROUP BY r."partition", r."offset"
),
joined AS (
  SELECT r.*, coalesce(c.context, []) AS context, try_cast(r.num AS HUGEINT) = 13 AS failed
  FROM ranks r LEFT JOIN ctx c ON r."partition" = c."partition" AND r."offset" = c."offset"
)
SELECT "partition", "offset", session_id, context,
       CASE WHEN failed THEN 'ModelCallError: model call failed for roll 13' END AS error,
       kept,
       CASE WHEN failed OR NOT kept THEN '' WHEN starts_with(lower(text), 'thorin') THEN 'Thorin' ELSE '' END AS "character",
       CASE WHEN failed THEN substring(text, 1, 60) WHEN NOT kept THEN '' ELSE text END AS action,
       CASE WHEN failed OR NOT kept THEN NULL ELSE try_cast(num AS INTEGER) END AS roll,
       CASE WHEN failed OR NOT kept THEN 'other'
            WHEN contains(lower(text), 'salvezza') THEN 'saving_throw'
            WHEN contains(lower(text), 'danni') THEN 'damage'
            WHEN contains(lower(text), 'attacca') THEN 'attack'
            WHEN contains(lower(text), 'prova') THEN 'skill' ELSE 'other' END AS roll_type,
       CASE WHEN failed OR NOT kept THEN 'unknown'
            WHEN try_cast(num AS DOUBLE) >= 30 THEN 'high'
            WHEN try_cast(num AS DOUBLE) >= 15 THEN 'medium' ELSE 'low' END AS party_risk,
       CASE WHEN failed THEN '(suggerimento non disponibile)' WHEN NOT kept THEN ''
            ELSE array_to_string(list_transform(context, lambda x: coalesce(x.t, '')), ',') END AS dm_hint,
       t, text, timestamp, campaign
FROM joined
"""


_ENRICH_COLUMNS_SQL = """ "partition", "offset", session_id, context, error, kept, "character", action, roll, roll_type,
       party_risk, dm_hint"""

# Every decoded message annotated by the keyword model with its kept context.
KEYWORD_FOLD_SQL = f"WITH fold AS ({_keyword_fold_sql('kept')})\nSELECT {_ENRICH_COLUMNS_SQL} FROM fold"

# The same with the previous five sentences seen as context.
KEYWORD_FOLD_SEEN_SQL = f"WITH fold AS ({_keyword_fold_sql('seen')})\nSELECT {_ENRICH_COLUMNS_SQL} FROM fold"

_ENRICHED_FROM_FOLD_SQL = f"""WITH fold AS ({_keyword_fold_sql('kept')})
SELECT "partition", "offset", t AS event_time, session_id, campaign, text AS raw_text, "character", action, roll,
       roll_type, party_risk, dm_hint, strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S.%fZ') AS ingest_ts
FROM fold WHERE kept"""

# Kept fold rows as enriched records stamped with the message time.
KEYWORD_ENRICHED_SQL = _ENRICHED_FROM_FOLD_SQL

# The served table rebuilt from every raw message.
KEYWORD_SERVED_SQL = f"""WITH e AS ({_ENRICHED_FROM_FOLD_SQL})
SELECT *, CAST(ingest_ts AS TIMESTAMPTZ) AS ingest_time, CAST(timezone('UTC', CAST(ingest_ts AS TIMESTAMPTZ)) AS DATE) AS ingest_date
FROM e"""


def _backfilled_sql() -> str:
    events = f"""
SELECT d.*, a.p_kept AS stored_kept FROM ({topic.decoded_events_sql(("topic",))}) d
LEFT JOIN ({replies.STORED_ANSWERS_SQL}) a USING (topic, "partition", "offset")"""
    merged = ", ".join(
        f'CASE WHEN a.call_id IS NULL THEN f."{name}" ELSE a."p_{name}" END AS "{name}"' for name in ANNOTATION_OUT[2:]
    )
    return f"""WITH fold AS ({_keyword_fold_sql('kept', events, f"coalesce(stored_kept, {_HAS_NUMBER})")})
SELECT f."partition", f."offset", t AS event_time, f.session_id, campaign, text AS raw_text, {merged},
       strftime(timezone('UTC', coalesce(a.answered_at, f.timestamp)), '%Y-%m-%dT%H:%M:%S.%fZ') AS ingest_ts,
       a.call_id IS NULL AS asked
FROM fold f LEFT JOIN ({replies.STORED_ANSWERS_SQL}) a ON f."partition" = a."partition" AND f."offset" = a."offset"
WHERE f.kept"""


# Stored answers where there are any, the keyword model's annotations elsewhere.
BACKFILLED_EVENTS_SQL = _backfilled_sql()

# The keyword model's annotations counted against the stored answers.
MODEL_DIFFERENCES_SQL = f"""
WITH fold AS ({_keyword_fold_sql('kept')}),
compared AS (
  SELECT f.*, a.p_kept, a.p_party_risk, a.p_roll_type, f.error IS NULL AND f.kept AND a.p_kept AS both_kept
  FROM fold f JOIN ({replies.STORED_ANSWERS_SQL}) a ON f."partition" = a."partition" AND f."offset" = a."offset"
), pairs AS (
  SELECT 'verdict' AS field, CASE WHEN p_kept THEN 'kept' ELSE 'dropped' END AS stored,
         CASE WHEN error IS NOT NULL THEN 'failed' WHEN kept THEN 'kept' ELSE 'dropped' END AS candidate
  FROM compared
  UNION ALL SELECT 'party_risk', p_party_risk, party_risk FROM compared WHERE both_kept
  UNION ALL SELECT 'roll_type', p_roll_type, roll_type FROM compared WHERE both_kept
)
SELECT field, stored, candidate, count(*) AS n FROM pairs GROUP BY ALL"""


def _recorded_events_sql() -> str:
    sentences = transcribe.WRITTEN_SENTENCES_SQL
    events = f"""
SELECT path_rank AS "partition", seq AS "offset", NULL::TIMESTAMPTZ AS timestamp, t, text, s.session_id, campaign
FROM ({sentences}) s LEFT JOIN session_catalog c ON s.session_id = c.session_id"""
    return f"""WITH fold AS ({_keyword_fold_sql('kept', events)})
SELECT s.request_id, s.seq, f.t AS event_time, f.session_id, campaign, f.text AS raw_text, "character", action, roll,
       roll_type, party_risk, dm_hint
FROM fold f JOIN ({sentences}) s ON f."partition" = s.path_rank AND f."offset" = s.seq
WHERE kept"""


# Written transcripts of requested recordings annotated by the keyword model, without ``ingest_ts``.
RECORDED_EVENTS_SQL = _recorded_events_sql()


# Further serving and audit queries ----------------------------------------------


def character_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and named character: documents, rolls by type, game-time span."""
    return dashboard.character_activity(_served(spark, folder))


def character_name_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Served documents with one name for all misheard spellings of a character."""
    return characters.character_name_merge(_served(spark, folder))


def session_risk_trend(spark: SparkSession, folder: str, window_s: int = 600) -> DataFrame:
    """Per session and game-time window: documents and the high-risk share."""
    return dashboard.session_risk_trend(_served(spark, folder), window_s)


def session_recap(spark: SparkSession, folder: str, pause_s: int = 30) -> DataFrame:
    """Each session scene by scene: times, characters, actions and the worst risk."""
    return dashboard.session_recap(_served(spark, folder), pause_s)


def session_handover_gaps(spark: SparkSession, folder: str, threshold_s: int = 30) -> DataFrame:
    """Stretches of game time in which a session has no event."""
    return messages.session_handover_gaps(_decoded(spark, folder), threshold_s)


def retry_annotation_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Messages asked more than once and whether their calls' annotations agree."""
    return replies.retry_annotation_diff(_parsed_calls(spark, folder))
