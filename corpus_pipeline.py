"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is stored
as Parquet before the next one reads it. All but the last return documents with
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.jaccard import distinct_documents
from basketlens.llm.mixing import mixed_documents
from basketlens.llm.packing import pack_documents
from basketlens.llm.pii import redact_documents
from basketlens.llm.quality_rules import kept_documents, without_boilerplate
from basketlens.plans.materialize import reliable
from basketlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    The others keep their whole text, by which near duplicates are recognised.
    """
    return kept_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, then drop the boilerplate lines that these share."""
    return without_boilerplate(reliable(distinct_documents(docs)))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their targets."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = reliable(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
