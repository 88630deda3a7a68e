"""From raw documents to packed training sequences, in stages that each work on what the one before kept.

``run(spark, input_folder)`` applies ``STAGES`` to the folder's documents. Each
stage is a function of (spark, documents, input_folder); its result is written
as Parquet and read again by the next one. All stages but the last return the
columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontaminate, near_duplicates, packing, perplexity, pseudonyms
from quarry.session import materialize, read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Leave out documents that trusted text makes improbable."""
    return perplexity.good_documents(docs, read_table(spark, input_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return near_duplicates.one_of_each(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontaminate.without_benchmark(docs, read_table(spark, input_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymize(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
