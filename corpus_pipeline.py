"""From raw documents to token ids: drop toxic texts and near copies, mix the sources, encode.

``run`` applies the stages in order. Each takes the documents that the one before
kept, writes its result as Parquet in the shared folder, and the next reads it there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import curriculum, queries, sentencepiece_fst, simhash, toxicity
from questlog.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity scorer does not call toxic; rows without an id stay."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    return toxicity.keep_clean(docs, toxicity.fit_scorer(docs, labels), queries.TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id stay."""
    groups = simhash.near_copies(docs, words=3, radius=3)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return curriculum.in_training_order(docs, curriculum.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece_fst.encode_texts(docs, queries.model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        out = os.path.join(folder, f"stage-{n}")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
