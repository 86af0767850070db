"""Prepares a document corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes the documents its predecessor kept and returns the documents it keeps, with the same columns; the last returns
packed sequences. ``run`` writes every stage's result as Parquet in the session's shared folder and reads it again, so a lost
executor costs the running stage only.

Texts may be null, empty or very long, and rows may repeat: a null text passes every stage and is packed as an empty one, and of
repeated rows one stays. Columns other than doc_id and text are kept as they are, whatever their names. Without documents, labels or
benchmark items the stages that need them change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregap.llm import decontamination, packing, repeats, simhash, toxicity
from caregap.llm.queries import table, tokenizer_file
from caregap.llm.tables import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.remove_toxic(docs, table(spark, sf_dir, "labels"), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that occur more than once are cut out of the texts.

    250 bytes are less than 50 words of nearly any prose, so a passage of that many words always holds a string to cut.
    """
    return repeats.remove_repeats(docs, length=250)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left becomes training sequences of 1024 tokens, as pieces with their ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end=0, size=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    scratch, docs = Scratch(spark, "corpus_pipeline"), table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
