import os

import pytest
from pyspark.sql import functions as F

from questlog.operators import audits, dashboard, messages, replay, replies, transcribe
from questlog.plans import folder
from questlog.schemas import TRANSPORT
from questlog.sources import publish, topic, transcripts

from oracle import duck_rows, same_rows

FOLDERS = ["sf0.001", "odd"]


def _raw(spark, rows):
    return spark.createDataFrame(
        [(None, v, "events", 0, i, None, 0) for i, v in enumerate(rows)], TRANSPORT
    )


def test_decode_sets_aside_what_is_not_one_object(spark):
    # Made-up topic values: good, padded, typed fields, two objects, non-objects, broken bytes.
    values = [
        b'{"t": "00:00:01", "text": "ok 3 danni", "session_id": "s1", "campaign": "c"}',
        b'  {"t": 5, "text": null, "session_id": null, "extra": 1}  ',
        b'{"t": {"h": 1}, "text": "  spazi  "}',
        b'{"a": 1} {"b": 2}',
        b"null",
        b"[]",
        b"42",
        b'"ciao"',
        b"true",
        b'{"t": "00:0',
        b"\xc3\x28",
        b"",
        None,
    ]
    raw = _raw(spark, values)
    decoded = {r.offset: r for r in topic.event_decode(raw).collect()}
    rejected = {r.offset: r.reason for r in topic.message_rejects(raw).collect()}
    assert sorted(decoded) == [0, 1, 2]
    assert decoded[1].t == "5" and decoded[1].text == "" and decoded[1].session_id is None
    assert decoded[2].t == '{"h":1}' and decoded[2].text == "  spazi  "
    assert rejected == {
        3: "not_json", 4: "not_object", 5: "not_object", 6: "not_object", 7: "not_object",
        8: "not_object", 9: "not_json", 10: "not_json", 11: "not_json", 12: "null",
    }


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize(
    "query,sql,columns",
    [
        (folder.event_decode, topic.DECODED_EVENTS_SQL, None),
        (folder.message_rejects, topic.REJECTED_MESSAGES_SQL, None),
        (folder.index_prepare, topic.SERVED_DOCUMENTS_SQL, None),
        (folder.risk_distribution, dashboard.RISK_SHARES_SQL, None),
        (folder.events_over_time, dashboard.HOURLY_DOCUMENTS_SQL, None),
        (folder.events_over_time_by_risk, dashboard.HOURLY_DOCUMENTS_BY_RISK_SQL, None),
        (folder.event_count, dashboard.DOCUMENT_COUNT_SQL, None),
        (folder.campaign_risk_breakdown, dashboard.CAMPAIGN_RISK_SHARES_SQL, None),
        (folder.field_filter, dashboard.HIGH_RISK_DOCUMENTS_SQL, None),
        (folder.served_dedup, dashboard.LATEST_COPIES_SQL, None),
        (folder.active_sessions_approx, dashboard.DAILY_SESSIONS_SQL, None),
        (folder.event_feed, dashboard.FEED_BY_TIME_SQL, None),
        (folder.arrival_order, messages.ARRIVAL_POSITIONS_SQL, None),
        (folder.offset_to_seconds, messages.MESSAGE_SECONDS_SQL, None),
        (folder.key_session_mismatch, messages.KEY_MISMATCHES_SQL, None),
        (folder.raw_duplicate_sends, messages.REPEATED_SENDS_SQL, None),
        (folder.out_of_order_events, messages.BACKWARD_STEPS_SQL, None),
        (folder.model_cost_per_session, audits.SESSION_COST_SQL, None),
        (folder.time_range_filter, dashboard.RECENT_DOCUMENTS_SQL, None),
        (folder.high_risk_recent_feed, dashboard.RECENT_HIGH_RISK_FEED_SQL, None),
        (folder.text_search, dashboard.SEARCH_HITS_SQL, None),
        (folder.search_hits_over_time, dashboard.HOURLY_SEARCH_HITS_SQL, None),
        (folder.session_timeline, dashboard.BUSIEST_SESSION_TIMELINE_SQL, None),
        (folder.transcript_scan, transcripts.SCANNED_UTTERANCES_SQL, None),
        (folder.transcript_profile, transcripts.TRANSCRIPT_PROFILE_SQL, None),
        (folder.event_envelope, replay.EVENT_ENVELOPES_SQL, None),
        (folder.replay_schedule, replay.REPLAY_TIMES_SQL, None),
        (folder.replay_duration_by_session, replay.REPLAY_DURATIONS_SQL, None),
        (folder.enriched_stream_source, dashboard.DECODED_ENRICHED_SQL, None),
        (folder.model_enrich, folder.KEYWORD_FOLD_SQL, None),
        (folder.model_enrich_seen, folder.KEYWORD_FOLD_SEEN_SQL, None),
        (folder.serving_rebuild, folder.KEYWORD_SERVED_SQL, None),
        (folder.seconds_to_offset, transcribe.SEGMENT_OFFSETS_SQL, None),
        (folder.segments_to_utterances, transcribe.RECORDING_UTTERANCES_SQL, None),
        (folder.clip_range, transcribe.CLIPPED_UTTERANCES_SQL, None),
        (folder.transcription_job, transcribe.TRANSCRIBED_REQUESTS_SQL, None),
        (folder.reply_parse, replies.TYPED_REPLIES_SQL, None),
        (folder.error_fallback, replies.FALLBACK_ANNOTATIONS_SQL, None),
        (folder.relevance_filter, replies.KEPT_ANNOTATIONS_SQL, None),
        (folder.enriched_project, replies.ENRICHED_CALLS_SQL, None),
        (folder.outcome_log, replies.CALL_OUTCOMES_SQL, None),
        (folder.session_outcome_summary, replies.SESSION_OUTCOMES_SQL, None),
        (folder.stored_reply_reprocess, replies.REPROCESSED_REPLIES_SQL, None),
        (folder.reply_shape_counts, replies.REPLY_SHAPES_SQL, None),
        (folder.context_window, replies.RECENT_CONTEXTS_SQL, None),
        (folder.prompt_build, replies.PROMPTS_SQL, None),
        (folder.model_outage_report, audits.OUTAGES_SQL, None),
        (folder.event_publish, publish.PUBLISHED_EVENTS_SQL, None),
        (folder.enriched_publish, publish.PUBLISHED_ENRICHED_SQL, None),
        (folder.transcript_replay_job, publish.REPLAYED_TOPIC_SQL, None),
        (folder.transcript_write, transcripts.WRITTEN_TRANSCRIPTS_SQL, None),
        (folder.annotation_domain_audit, audits.DOMAIN_OUTLIERS_SQL, None),
        (folder.character_activity, dashboard.CHARACTER_ACTIVITY_SQL, None),
        (folder.session_risk_trend, dashboard.SESSION_RISK_TREND_SQL, None),
        (folder.retry_annotation_diff, replies.RETRY_DISAGREEMENTS_SQL, None),
        (folder.session_recap, dashboard.SESSION_SCENES_SQL, None),
        (folder.session_handover_gaps, messages.SESSION_GAPS_SQL, None),
    ],
)
def test_matches_reference_sql(spark, data_root, name, query, sql, columns):
    path = os.path.join(data_root, name)
    ok, detail = same_rows(query(spark, path).collect(), duck_rows(path, sql))
    assert ok, detail


def test_text_search_matches_whole_words_ignoring_case(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    served = folder.index_prepare(spark, path)
    hits = dashboard.text_search(served, ["ATTACCA", "furtività", "no-word"]).select("partition", "offset")
    expected = served.filter(
        F.exists(
            F.array_union(
                F.array_union(F.split(F.lower("raw_text"), r"[^\p{L}\p{N}]+"), F.split(F.lower("action"), r"[^\p{L}\p{N}]+")),
                F.split(F.lower("dm_hint"), r"[^\p{L}\p{N}]+"),
            ),
            lambda w: w.isin("attacca", "furtività"),
        )
    ).select("partition", "offset")
    assert sorted(hits.collect()) == sorted(expected.collect())
    assert hits.count() > 0


def test_time_range_filter_bounds_are_inclusive(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    served = folder.index_prepare(spark, path)
    now = served.agg(F.max("ingest_time")).first()[0]
    got = dashboard.time_range_filter(served, now, "3 days")
    lower = F.lit(now) - F.expr("INTERVAL 3 DAYS")
    expected = served.filter((F.col("ingest_time") >= lower) & (F.col("ingest_time") <= F.lit(now)))
    assert sorted(got.select("partition", "offset").collect()) == sorted(expected.select("partition", "offset").collect())


def test_time_range_filter_opens_only_the_days_it_needs(spark, data_root, scratch):
    table = os.path.join(scratch, "served")
    folder.index_prepare(spark, os.path.join(data_root, "sf0.001")).write.partitionBy("ingest_date").parquet(table)
    recent = dashboard.time_range_filter(spark.read.parquet(table))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert ">=" in filters and "<=" in filters
    assert recent.count() > 0
