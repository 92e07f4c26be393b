"""The corpus operators over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import (
    curriculum, dialogue, edit_fingerprint, embedding_dedup, fill_in_middle, licences, repeated_strings, sentencepiece_fst, sharding, simhash,
    toxicity, warc, whitening,
)
from questlog.session import read_table, run_dir

PIECES = "piece_bpe_32k.model"
#: Documents with a score from here on are called toxic.
TOXIC_SCORE = 0.3


def model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of all ids, from which no model learns."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = sharding.shard_by_size(read_table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records that the archives hold."""
    archives = run_dir(spark, "archives")
    warc.write_archives(warc.mark_revisits(read_table(spark, folder, "pages")), archives, "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, archives)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents."""
    return sentencepiece_fst.encode_texts(read_table(spark, folder, "documents"), model_file())


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"), 0.98)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents are or state."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each speaker."""
    return dialogue.rotate_perspectives(read_table(spark, folder, "conversations"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    scorer = toxicity.fit_scorer(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, scorer)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit, and their groups of near copies."""
    return edit_fingerprint.group_near_copies(edit_fingerprint.fingerprint_edits(read_table(spark, folder, "documents")))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when training takes each document."""
    placed = curriculum.mix_sources(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "source_size", "target", "taken", "positions")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return simhash.near_copies(read_table(spark, folder, "documents"), words=3, radius=3)


def middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged so that their middle comes last, and whether they come back."""
    found = fill_in_middle.rearrange_texts(read_table(spark, folder, "documents"), seed=1)
    restored = fill_in_middle.restored_text(F.col("form"), F.col("output"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256"))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their four principal components; ``deviation`` is null where it is over 63 bits."""
    found = whitening.whiten_embeddings(read_table(spark, folder, "embeddings"), 4)
    deviation = F.col("deviation").try_cast("bigint").alias("deviation")
    return found.select("vec_id", "component", "n", deviation, "whitened", "explained", "identity_error")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that came before."""
    found = repeated_strings.remove_repeats(read_table(spark, folder, "documents"), 100)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
