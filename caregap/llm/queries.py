"""The operators of this package applied to the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.llm import decontamination, language_model, minhash, packing, quality, repeats, simhash, token_files, toxicity, vector_search
from caregap.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR; tasks read it too, so all machines need it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read every document's place, size and checksum back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end=2)
    return token_files.token_file_digests(spark, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), threshold=0.3)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)


def near_duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by the similarity of its word shingles."""
    return minhash.near_duplicate_sets(table(spark, folder, "documents"), shingle=4, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.packed_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end=0, size=1024)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), threshold=0.7)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under the subword-lattice model and under a plain unigram model."""
    return language_model.text_scores(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated passage of 400 bytes or more leaves of each document."""
    return repeats.repeat_report(table(spark, folder, "documents"), length=400)
