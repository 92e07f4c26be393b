"""Every corpus operator on empty tables and on tables whose further columns have unlucky names. Rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from questlog.llm import (
    curriculum, dialogue, edit_fingerprint, embedding_dedup, fill_in_middle, licences, queries, repeated_strings, sentencepiece_fst,
    sharding, simhash, toxicity, warc, whitening,
)

DOCS = "doc_id bigint, text string, source string"
FURTHER = [
    "id", "toxic", "label", "l", "e", "n", "k", "c", "d", "b", "s", "a", "at", "_at", "_id", "row", "node", "key", "bucket", "part", "parts",
    "size", "first", "place", "place_", "end", "word", "words", "copies", "component", "payload", "speaker", "who", "said", "t", "x", "h",
]
SENTENCE = "the old dragon sleeps under the mountain and no traveller dares to wake it "
ROWS = {
    DOCS: [(i, SENTENCE * (1 + i % 3) + str(i % 4), "ab"[i % 2]) for i in range(12)],
    "page_id bigint, url string, html string": [(i, f"https://example.org/{i}", SENTENCE * (2 + i % 3)) for i in range(12)],
    "vec_id bigint, embedding array<float>, label int": [(i, [1.0, float(i % 5), 0.5 * (i % 3)], 1) for i in range(12)],
    "conv_id bigint, turn int, role string, text string": [(i // 4, i % 4, ["system", "ann", "bob", "ann"][i % 4], SENTENCE) for i in range(12)],
}
PAGES, VECTORS, TURNS = list(ROWS)[1:]


def archives(pages, folder):
    warc.write_archives(warc.mark_revisits(pages), folder, "2026-01-01T00:00:00Z")
    return warc.read_archives(pages.sparkSession, folder)


def toxicity_scores(docs, _):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.fit_scorer(docs, labels))


OPERATORS = {
    "sharding": (DOCS, lambda docs, _: sharding.shard_by_size(docs, 3)),
    "archives": (PAGES, archives),
    "encoding": (DOCS, lambda docs, _: sentencepiece_fst.encode_texts(docs, queries.model_file()).select("doc_id", "ids")),
    "vector links": (VECTORS, lambda vectors, _: embedding_dedup.near_vectors(vectors)),
    "licences": (DOCS, lambda docs, _: licences.find_licences(docs)),
    "perspectives": (TURNS, lambda turns, _: dialogue.rotate_perspectives(turns)),
    "toxicity": (DOCS, toxicity_scores),
    "edit fingerprints": (DOCS, lambda docs, _: edit_fingerprint.group_near_copies(edit_fingerprint.fingerprint_edits(docs))),
    "training order": (DOCS, lambda docs, _: curriculum.in_training_order(docs, curriculum.mix_sources(docs)).select("doc_id", "text")),
    "near copies": (DOCS, lambda docs, _: simhash.near_copies(docs, words=3, radius=3)),
    "middles": (DOCS, lambda docs, _: fill_in_middle.rearrange_texts(docs, seed=1)),
    "whitening": (VECTORS, lambda vectors, _: whitening.whiten_embeddings(vectors, 1).select("vec_id", "n", "deviation")),
    "repeats": (DOCS, lambda docs, _: repeated_strings.remove_repeats(docs, 100)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, tmp_path, name):
    schema, operator = OPERATORS[name]
    plain = spark.createDataFrame(ROWS[schema], schema)
    more = plain.select("*", *[F.lit(-1).alias(c) for c in FURTHER if c not in plain.columns])
    assert operator(plain.limit(0), str(tmp_path / "none")).collect() == []
    expected, found = (operator(t, str(tmp_path / str(i))) for i, t in enumerate((plain, more)))
    assert sorted(map(repr, found.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))
    assert expected.count() or name == "licences"
