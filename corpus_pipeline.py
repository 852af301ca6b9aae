"""From raw documents to packed training sequences.

Five stages, each a corpus operator applied to all that the one before kept:
quality rules, quality classifier, near-duplicate removal, removal of
repeated passages, packing.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, tokens
from sluice.llm.jobs import quality_model
from sluice.llm.storage import written


def quality_rule_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the adaptive limits of their language and source."""
    return quality_rules.judged(quality_rules.with_measures(docs)).where("kept").select(docs.columns)


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds good with a probability of 0.3 or more."""
    score = quality_classifier.score(F.col("text"), quality_model(spark, sf_dir), spark)
    return docs.where(score >= 0.3)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return near_duplicates.first_of_each_group(docs, radius=4, shingle=4)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without a word go."""
    cut = repeated_passages.remove_repeated_passages(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 2,048 tokens."""
    ranks = tokens.broadcast_ranks(spark, tokens.default_ranks("byte_bpe_50k.tiktoken"))
    return packing.pack(docs, ranks, specials={"<|endoftext|>": 50256})


STAGES = [
    ("quality rules", quality_rule_stage),
    ("quality classifier", quality_classifier_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
