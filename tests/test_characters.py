"""Misheard spellings of a character get one name."""

import os
import random

import pytest
from oracle import duck_rows, same_rows

from questlog.operators.characters import MERGED_NAMES_SQL, character_name_merge
from questlog.plans import folder


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_matches_pairwise_comparison(spark, data_root, name):
    path = os.path.join(data_root, name)
    rows = folder.character_name_merge(spark, path).collect()
    ok, detail = same_rows(rows, duck_rows(path, MERGED_NAMES_SQL))
    assert rows and ok, detail


def _one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _groups(forms):
    """Brute force: merge groups while any two hold forms one edit apart."""
    groups = []
    for form in forms:
        near = [g for g in groups if any(len(form) >= 5 and len(f) >= 5 and _one_edit_apart(form, f) for f in g)]
        groups = [g for g in groups if g not in near] + [{form}.union(*near)]
    return {frozenset(g) for g in groups}


def test_random_names_group_as_by_brute_force(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choice("aèk𝒳") for _ in range(rng.randint(3, 8))) for _ in range(250)})
    served = spark.createDataFrame([(0, i, None, n) for i, n in enumerate(names)],
                                   "partition int, offset long, campaign string, character string")
    found = {}
    for r in character_name_merge(served).collect():
        found.setdefault(r.name, set()).add(r.character)
    assert {frozenset(g) for g in found.values()} == _groups(names)


def test_chains_ties_and_campaigns(spark):
    # Made-up names: a chain of misspellings, one with more documents, short and empty names.
    names = [("a", "Thorin"), ("a", "THORIN!"), ("a", "Torin"), ("a", "Torim"), ("a", "Torim"), ("b", "Torin"), ("a", "Kira"),
             ("a", "Kyra"), ("a", "--"), ("a", None), (None, "Elowen"), (None, "Elowin")]
    served = spark.createDataFrame([(0, i, *n) for i, n in enumerate(names)],
                                   "partition int, offset long, campaign string, character string")
    got = {r.offset: r.name for r in character_name_merge(served).collect()}
    assert got == {0: "Torim", 1: "Torim", 2: "Torim", 3: "Torim", 4: "Torim", 5: "Torin", 6: "Kira", 7: "Kyra",
                   10: "Elowen", 11: "Elowen"}
    assert character_name_merge(served.limit(0)).count() == 0
