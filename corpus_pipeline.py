"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept: quality rules, removal of repeated lines, removal
of near-duplicate documents, mixing of sources, packing. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.binary_packing import cut, number_sequences
from tideline.llm.chosen_path import near_duplicates
from tideline.llm.fuzzy_lines import drop_repeated_lines
from tideline.llm.jobs import draw_mixture, vocabulary
from tideline.llm.quality_rules import cascade, default_rules
from tideline.llm.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return cascade(docs, default_rules(F.col("text"))).filter("rejected_by is null").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen before; those that had nothing else go."""
    left = drop_repeated_lines(docs).filter("n_dropped_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    gone = near_duplicates(docs, width=5, percent=80).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weights; those of small sources with large weights come more than once."""
    return draw_mixture(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids, each of power-of-two length and from one document."""
    return number_sequences(cut(docs, vocabulary()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing what each one keeps."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = scratch.table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
