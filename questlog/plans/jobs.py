"""End-to-end jobs composed from the operators.

* ``transcription_job``: requested media → per-session JSON Lines transcripts.
* ``transcript_replay_job``: stored transcripts → keyed event topic with release times.
* ``enrich_batch``: decoded events → model fold → chatter filter → enriched records.
* ``serving_rebuild``: every raw message → one clean served table, from scratch.
* ``stored_reply_reprocess_job``: enriched records rebuilt from logged replies.
* ``enrichment_backfill``: the same, with the model asked where no reply can be used.
* ``recording_to_events``: requested media → transcripts → enriched records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions.timecodes import iso_instant, utc_date, utc_iso_micros
from questlog.models import Model
from questlog.operators import replay, replies
from questlog.operators.dashboard import SERVED_OUT, index_prepare
from questlog.operators.enrich import model_enrich
from questlog.operators.ordering import running_count
from questlog.operators.transcribe import clip_bounds, clip_range, segments_to_utterances
from questlog.schemas import ANNOTATION_FIELDS
from questlog.session import materialize
from questlog.sources import publish, transcripts
from questlog.sources.media import Loader, media_transcribe, recognizer_json_loader
from questlog.sources.topic import event_decode
from questlog.tasks import TABLETOP, Task

ENRICHED_COLUMNS = [
    "event_time", "session_id", "campaign", "raw_text", "character", "action",
    "roll", "roll_type", "party_risk", "dm_hint", "ingest_ts",
]


def enrich_batch(
    events: DataFrame,
    model: Model,
    *,
    task: Task = TABLETOP,
    n: int = 5,
    order=("partition", "offset"),
    clock: Column | None = None,
    carry=(),
) -> DataFrame:
    """Enrich decoded events as the stream does: one call per event with kept
    context, fallback on failure, chatter dropped, the enriched record projected.

    ``clock`` stamps ``ingest_ts`` (default: the time of the call's batch).
    """
    extra = [c for c in ("t", "text", "campaign", *carry) if c in events.columns]
    stamped = events.withColumn("_clock", clock if clock is not None else F.current_timestamp())
    annotated = model_enrich(stamped, model, task, context="kept", n=n, order=order, carry=[*extra, "_clock"])
    kept = replies.relevance_filter(annotated)
    keys = [c for c in order if c != "session_id"]
    return kept.select(
        *keys,
        *[c for c in carry if c not in keys],
        F.col("t").alias("event_time") if "t" in kept.columns else F.lit(None).alias("event_time"),
        "session_id",
        "campaign",
        F.coalesce(F.col("text"), F.lit("")).alias("raw_text"),
        "character",
        "action",
        "roll",
        "roll_type",
        "party_risk",
        "dm_hint",
        utc_iso_micros(F.col("_clock")).alias("ingest_ts"),
    )


def daily_risk_counts(enriched: DataFrame) -> DataFrame:
    """Game events per UTC day of ingest and risk level."""
    day = utc_date(iso_instant(F.col("ingest_ts")))
    return enriched.groupBy(day.alias("day"), "party_risk").agg(F.count(F.lit(1)).alias("n"))


def serving_rebuild(raw: DataFrame, model: Model, table: str, *, task: Task = TABLETOP) -> DataFrame:
    """Reprocess every raw message into one clean served table and return it.

    The table is written with ``overwrite``, so it holds exactly this run's rows
    whatever it held before, and running twice gives the same table. No streaming
    checkpoint or context state is read: the fold starts empty for every session.
    Use a location that no streaming sink owns, since a streaming file sink keeps
    its own commit log in its folder.
    """
    decoded = event_decode(raw)
    enriched = enrich_batch(decoded, model, task=task, clock=F.col("timestamp"))
    served = index_prepare(enriched).select(*SERVED_OUT)
    served.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ingest_date").parquet(table)
    return raw.sparkSession.read.parquet(table).select(*SERVED_OUT)


def stored_reply_reprocess_job(raw: DataFrame, calls: DataFrame, table: str) -> DataFrame:
    """Rebuild enriched records from each message's latest logged reply, without
    calling a model, write them to ``table`` and return the written rows."""
    latest = replies.latest_call(calls)
    chosen = calls.join(latest.select("call_id"), "call_id", "left_semi")
    annotated = replies.error_fallback(replies.reply_parse(chosen), event_decode(raw), TABLETOP)
    enriched = replies.enriched_project(replies.relevance_filter(annotated), replies.call_clock())
    out = enriched.select("partition", "offset", "call_id", *ENRICHED_COLUMNS)
    out.write.mode("overwrite").parquet(table)
    return raw.sparkSession.read.parquet(table)


def enrichment_backfill(
    raw: DataFrame, calls: DataFrame, model: Model, table: str, *, task: Task = TABLETOP, n: int = 5
) -> DataFrame:
    """Repair the enriched records after an outage: ask the model only about messages
    without a usable stored answer, and keep all other annotations.

    A new call's context is the ``n`` messages kept before it in its session, by a
    stored answer or by a new call. ``asked`` tells the new annotations; they are
    stamped with the message's time, stored ones with the time of their answer. The
    records replace what ``table`` held, and are returned as written.
    """
    known = event_decode(raw).join(replies.stored_answers(calls), ["topic", "partition", "offset"], "left")
    known = known.select("*", "answer.*").withColumnRenamed("kept", "verdict")
    stored = {name: f"stored_{name}" for name in ANNOTATION_FIELDS}
    carried = ["timestamp", "t", "text", "campaign", "answered_at", *stored.values()]
    annotated = model_enrich(known.withColumnsRenamed(stored), model, task, n=n, carry=carried, verdict="verdict")
    asked = F.col("verdict").isNull()
    merged = annotated.withColumns(
        {name: F.when(asked, F.col(name)).otherwise(F.col(old)) for name, old in stored.items()}
    )
    clock = F.when(asked, F.col("timestamp")).otherwise(F.col("answered_at"))
    enriched = replies.enriched_project(replies.relevance_filter(merged), clock).withColumn("asked", asked)
    enriched.select("partition", "offset", *ENRICHED_COLUMNS, "asked").write.mode("overwrite").parquet(table)
    return raw.sparkSession.read.parquet(table)


def transcription_job(
    requests: DataFrame,
    media: DataFrame,
    out_root: str,
    *,
    loader: Loader = recognizer_json_loader,
    lang: str = "it",
) -> tuple[DataFrame, DataFrame]:
    """Transcribe requested recordings, clip each to its span, and write one JSON
    Lines transcript per output path.

    Returns ``(rows, failures)``: one row per kept utterance per request
    (``request_id, seq, session_id, t, text, out_path, written``) and one row per failed
    request with its reason. When requests share an output path the latest
    ``requested_at`` (ties to the larger ``request_id``) is the one ``written``. Files are
    written under ``out_root/session_id=<id>/out_path=<path>/``.
    """
    wanted = media.join(requests.select(F.col("source").alias("path")).distinct(), "path", "left_semi")
    # Written once: the files, rows and failures below would each transcribe again.
    transcribed = materialize(media_transcribe(wanted, loader, lang), "transcribed")
    utterances = segments_to_utterances(transcribed)
    bounded = clip_bounds(requests)
    status = bounded.join(
        transcribed.select(F.col("path").alias("source"), F.col("error").alias("_media_error"), F.lit(True).alias("_known")),
        "source",
        "left",
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_recording"))
        .when(F.col("_media_error").isNotNull(), F.concat(F.lit("undecodable: "), F.col("_media_error")))
        .when(F.col("bad_bound"), F.lit("bad_clip_bound"))
    )
    status = status.withColumn("reason", reason)
    failures = status.filter(F.col("reason").isNotNull()).select("request_id", "source", "out_path", "reason")
    good = status.filter(F.col("reason").isNull()).select("request_id", "source", "clip_start", "clip_end", "out_path", "requested_at")
    clipped = clip_range(utterances, good, rebase=True)
    numbered = running_count(clipped, "request_id", [], "position", "seq")
    winners = good.groupBy("out_path").agg(F.max(F.struct("requested_at", "request_id"))["request_id"].alias("_winner"))
    rows = numbered.join(good.select("request_id", "out_path").join(winners, "out_path"), "request_id").select(
        "request_id",
        "seq",
        transcripts.session_of_path(F.col("out_path")).alias("session_id"),
        "t",
        "text",
        "out_path",
        (F.col("request_id") == F.col("_winner")).alias("written"),
    )
    rows = materialize(rows, "transcribed-requests")
    transcripts.transcript_write(rows.filter("written"), out_root, files=("session_id", "out_path"))
    return rows, failures


def recording_to_events(
    requests: DataFrame,
    media: DataFrame,
    catalog: DataFrame,
    model: Model,
    out_root: str,
    *,
    loader: Loader = recognizer_json_loader,
    lang: str = "it",
    task: Task = TABLETOP,
) -> tuple[DataFrame, DataFrame]:
    """Requested recordings to enriched records in one run: transcribe, clip, write the
    transcripts, add campaigns, ask the model once per sentence and drop chatter.

    Only the transcript that is written for an output path gives events. A session
    with several paths takes them in path order and keeps one context through all.
    Returns ``(events, failures)``, the failures as ``transcription_job`` reports them.
    """
    rows, failures = transcription_job(requests, media, out_root, loader=loader, lang=lang)
    campaigns = catalog.select("session_id", "campaign")
    sentences = rows.filter("written").join(campaigns, "session_id", "left")
    events = enrich_batch(sentences, model, task=task, order=("out_path", "seq"), carry=("request_id",))
    return events.select("request_id", "seq", *ENRICHED_COLUMNS), failures


def transcript_replay_job(
    lines: DataFrame, catalog: DataFrame, sink: str | None = None, *, kafka: dict | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replay stored transcripts as a keyed topic: scan, wrap with session and
    campaign, schedule release times by the session's speed, and publish.

    Returns ``(rows, rejects)``: one row per scanned utterance with its envelope,
    ``wait_s``, ``release_s``, and the published ``key`` and ``value``; and the
    transcript lines that are not JSON objects.
    """
    utterances, rejects = transcripts.transcript_scan(lines, with_rejects=True)
    envelopes = replay.event_envelope(utterances, catalog)
    scheduled = replay.replay_schedule(envelopes, catalog)
    published = publish.event_publish(scheduled, sink, kafka=kafka)
    if kafka is None:
        published = lines.sparkSession.read.parquet(sink)
    rows = scheduled.join(published.select("session_id", "seq", "key", "value"), ["session_id", "seq"])
    return rows.select("session_id", "seq", "t", "text", "campaign", "wait_s", "release_s", "key", "value"), rejects


def transcript_enrich_batch(lines: DataFrame, catalog: DataFrame, model: Model, *, task: Task = TABLETOP) -> DataFrame:
    """Enrich stored transcripts without a topic: scan, wrap, fold with kept
    context, fall back, drop chatter. ``(session_id, seq)`` plays the message position."""
    envelopes = replay.event_envelope(transcripts.transcript_scan(lines), catalog)
    enriched = enrich_batch(envelopes, model, task=task, order=("seq",))
    return enriched.select("session_id", "seq", *[c for c in ENRICHED_COLUMNS if c != "session_id"])
