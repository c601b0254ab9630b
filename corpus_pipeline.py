"""Training corpus from raw documents: quality, toxicity, near copies, repeated passages, packing.

Each stage works on everything the one before it kept, stored as Parquet in the shared folder, so a
lost executor costs at most the stage at hand. All stages but the last return the columns of the
documents. Rows that share a document id count as one document from the near-copy stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfield.llm import jobs, packing, repeats, repetition, simhash, toxicity
from sensorfield.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules; null, empty and very short texts go."""
    return repetition.keep_good(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model from the labels in ``sf_dir``."""
    return toxicity.keep_civil(docs, jobs.toxicity_model(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.drop_near_copies(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words that one with a smaller id holds; ``n_chars`` follows the text."""
    found = repeats.remove_repeats(docs)
    changed = {"text": F.col("kept"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row")["n_chars"])}
    if "n_chars" not in docs.columns:
        del changed["n_chars"]
    return found.select(*((changed[c] if c in changed else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
