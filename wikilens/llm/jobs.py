"""Entry points that run each operator over a folder of exports named ``<table>.parquet``."""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilens.llm import alignment, bpe, classifier, divergence, mixing, ngram_lm, quality_rules, repeats, simhash, token_files, topk, warc


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``; a null id is in the last fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(folds - 1))


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"), shingle=4, radius=4)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the nine tenths not held out."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", (fold(F.col("doc_id"), 10) == 0).alias("held_out")
    )
    model = ngram_lm.train(docs.where(~F.col("held_out")))
    return ngram_lm.score(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the line rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.screen(docs).select("row.doc_id", *[m.split()[0] for m in quality_rules.MEASURES.split(", ")])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, learnt from the labels of four folds of five."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return classifier.score(docs, classifier.train(docs, labels)).select(
        "row.doc_id",
        (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, with its source's size and target."""
    plan = mixing.mixing_plan(read(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one, components in 256ths."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def token_files_round_trip(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to files and report, from the files, where each lies and its checksum."""
    tokenizer = token_files.tokenizer_file(spark, tokenizer_path("byte_bpe_50k.json"))
    files = token_files.write_tokens(read(spark, data_dir, "documents"), tokenizer, end_id)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and give digests of both."""
    ranks = bpe.Ranks(spark, tokenizer_path("byte_bpe_50k.tiktoken"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ranks.open()
        for batch in batches:
            n, coded, decoded = [], [], []
            for value in batch.column("ids"):
                ids = value.as_py()
                n.append(len(ids))
                coded.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids, encoding)).hexdigest())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": coded, "decoded_sha256": decoded}
            )

    return bpe.encode(read(spark, data_dir, "documents"), ranks).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files and list the records read back from them."""
    return warc.read_archives(warc.write_archives(read(spark, data_dir, "pages")), payload=False).drop("url")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document strings of 400 repeated bytes cover, and a checksum of what is left."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers group and link in each document, and how common these links are."""
    pair = alignment.tokenizer_pair(spark, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    aligned = alignment.align(read(spark, data_dir, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score(aligned, alignment.count_links(aligned)).withColumn("groups_sha256", digest).drop("groups")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit(read(spark, data_dir, "documents"))
