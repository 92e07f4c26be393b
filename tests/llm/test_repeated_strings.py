"""Removed repeats against a search for every string. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from questlog.llm import repeated_strings


def expected(rows, least):
    first, out = {}, Counter()
    texts = sorted({(-(2**63) if i is None else i, (t or "").encode()) for i, t in rows})
    kept = {}
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - least + 1):
            if first.setdefault(text[a : a + least], (doc, a)) != (doc, a):
                gone[a : a + least] = True
        steps = int(np.count_nonzero(np.diff(np.append(False, gone).astype(int)) == 1))
        kept[doc, text] = (len(text), int(gone.sum()), steps, bytes(b for b, g in zip(text, gone) if not g))
    for i, t in rows:
        out[i, kept[-(2**63) if i is None else i, (t or "").encode()]] += 1
    return out


def corpus():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdeè漢") for _ in range(rng.randrange(1, 8))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passages = [text(n) for n in (12, 30, 60, 200)]
    rows = [(None, text(50)), (None, None), (-5, ""), (1, "x" * 300), (2, "ab" * 400), (3, "x" * 5000), (4, "x" * 99), (5, "x" * 100)]
    for i in range(10, 200):
        parts = [text(rng.randrange(60)), rng.choice(passages), text(rng.randrange(60)), rng.choice(passages)]
        rows.append((i, " ".join(parts)))
    for i in range(200, 260):
        original = rows[20 + i % 4][1]
        cut = rng.randrange(len(original))
        rows.append((i, original if i % 3 else original[:cut] + "!" + original[cut:]))
    return rows + [rows[30], rows[31]]


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, key string")
    rows = repeated_strings.remove_repeats(docs, **options).collect()
    return Counter((r["doc_id"], (r["n_bytes"], sum(s["stop"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"]))) for r in rows)


@pytest.mark.parametrize("options", [{}, {"most_rows": 5}, {"least": 40}])
def test_repeats_equal_a_search_for_every_string(spark, options):
    rows = corpus()
    assert found(spark, rows, **options) == expected(rows, options.get("least", 100))


def test_no_texts(spark):
    assert not found(spark, [])


def test_long_texts_are_cut_in_stretches(monkeypatch):
    monkeypatch.setattr(repeated_strings, "STRETCH", 50)
    lots = list(repeated_strings.stretches([(7, bytes(range(200)))], 20))
    starts = [start for lot in lots for _, start, _ in lot]
    windows = [start + a for lot in lots for _, start, text in lot for a in range(len(text) - 19)]
    assert len(starts) == 4 and windows == list(range(181))


def test_groups_of_common_prefixes():
    rng = random.Random(2)
    symbols = np.array([rng.choice([0, 1, 1, 2]) for _ in range(400)] + [0])
    order, differs = repeated_strings.prefix_groups(symbols, 9)
    starts = [tuple(np.roll(symbols, -i)[:9]) for i in order]
    assert starts == sorted(starts)
    assert differs.tolist() == [True, *(a != b for a, b in zip(starts, starts[1:]))]
