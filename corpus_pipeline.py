"""Turn a corpus of documents into token ids for training.

``STAGES`` are applied in order, each to all that the one before it kept. A
stage takes (spark, docs, data folder); all but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.llm import bpe, classifier, mixing, quality_rules, simhash
from wikilens.llm.jobs import fold, read, tokenizer_path


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that lose too much or fail the base rules."""
    return quality_rules.keep_clean(docs, length_col="n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is under 0.3.

    The classifier learns from the labelled documents as they came, since the
    rules before it leave few bad ones to learn from.
    """
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = classifier.train(read(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return classifier.score(docs, model).where("score >= 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most four bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source reaches its target share."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids, n_tokens)`` of every document in the mix."""
    ids = bpe.encode(docs, bpe.Ranks(spark, tokenizer_path("byte_bpe_50k.tiktoken")))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", clean_lines),
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, storing what each returns."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
