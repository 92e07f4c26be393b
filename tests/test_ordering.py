"""The blocked per-session helpers against a plain Python reference."""

import random

from pyspark.sql import functions as F

from questlog.operators.ordering import last_before, number_in_order, recent_entries, running_count, running_sum


def _rows(seed=3, n=400):
    rng = random.Random(seed)
    sessions = ["hot"] * 5 + ["a", "b", None]
    rows, used = [], set()
    while len(rows) < n:
        key = (rng.choice(sessions), rng.randrange(3), rng.randrange(5000))
        if key in used:
            continue
        used.add(key)
        flag = rng.random() < 0.6
        value = rng.choice([None, rng.randrange(100)])
        rows.append((*key, flag, value))
    return rows


SCHEMA = "s string, p int, o long, f boolean, v long"


def _ordered(rows):
    by_session = {}
    for r in rows:
        by_session.setdefault(r[0], []).append(r)
    for session in by_session.values():
        session.sort(key=lambda r: (r[1], r[2]))
    return by_session


def test_running_count_and_sum_cross_blocks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_count(df, "s", ["p"], "o", "pos", block=7)
    out = running_count(out, "s", ["p"], "o", "kb", flag=F.col("f"), inclusive=False, block=7)
    out = running_sum(out, "s", ["p"], "o", F.col("v"), "total", block=11)
    got = {(r.s, r.p, r.o): (r.pos, r.kb, r.total) for r in out.collect()}
    for session in _ordered(rows).values():
        kept = total = 0
        for i, r in enumerate(session, start=1):
            total += r[4] or 0
            assert got[r[:3]] == (i, kept, total)
            kept += r[3]


def test_last_before_finds_the_nearest_earlier_value(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    out = last_before(df, "s", ["p"], "o", F.col("v"), "prev", block=13)
    got = {(r.s, r.p, r.o): r.prev for r in out.collect()}
    for session in _ordered(rows).values():
        last = None
        for r in session:
            assert got[r[:3]] == last
            if r[4] is not None:
                last = r[4]


def test_recent_entries_takes_the_previous_rows(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = running_count(df, "s", ["p"], "o", "pos", block=5)
    # Blocks smaller than the context, and larger ones.
    for block in (3, 7):
        out = recent_entries(ranked, ["s"], "pos", F.col("o"), 5, "ctx", block=block)
        out = recent_entries(out, ["s"], "pos", F.col("o"), 5, "upto", inclusive=True, block=block)
        found = out.collect()
        assert len(found) == len(rows)
        assert all(list(r.upto) == [*r.ctx, r.o][-5:] for r in found)
        got = {(r.s, r.p, r.o): list(r.ctx) for r in found}
        for session in _ordered(rows).values():
            for i, r in enumerate(session):
                assert got[r[:3]] == [x[2] for x in session[max(0, i - 5) : i]]


def test_number_in_order_is_a_total_ranking(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    out = number_in_order(df, [F.col("v").asc_nulls_last(), "s", "p", "o"], "n")
    got = sorted((r.n, r.v, r.s, r.p, r.o) for r in out.collect())
    expected = sorted(rows, key=lambda r: (r[4] is None, r[4] or 0, r[0] is not None, r[0] or "", r[1], r[2]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2], g[3], g[4]) for g in got] == [(r[4], r[0], r[1], r[2]) for r in expected]
