"""Queries whose output is not fixed exactly: checked against their bounds."""

import math
import os

from questlog.plans import folder

from oracle import duck_rows


def test_latency_quantiles_are_group_values_within_one_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {(r.model, r.day): r for r in folder.model_latency_quantiles(spark, path).collect()}
    groups = {}
    for model, day, latency in duck_rows(
        path,
        "SELECT model, CAST(timezone('UTC', requested_at) AS DATE), latency_ms "
        "FROM (SELECT DISTINCT ON (call_id) * FROM model_calls)",
    ):
        groups.setdefault((model, day), []).append(latency)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row.calls == len(values)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (key, q, value)
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * len(values))


def test_transcript_enrich_batch_keeps_numbered_sentences(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    enriched = folder.transcript_enrich_batch(spark, path)
    scanned = folder.event_envelope(spark, path)
    with_numbers = scanned.filter("text rlike '[0-9]'")
    assert sorted((r.session_id, r.seq) for r in enriched.collect()) == sorted(
        (r.session_id, r.seq) for r in with_numbers.collect()
    )
    assert enriched.filter("ingest_ts IS NULL").count() == 0
