"""Prepare a document collection for language-model training, stage by stage.

Low-quality and toxic documents go first, then passages that other documents hold, near-duplicate documents, and
documents that repeat benchmark passages. What is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starshelf.llm import queries
from starshelf.llm.common import staged, table
from starshelf.llm.decontaminate import remove_contaminated
from starshelf.llm.linechunks import clean_lines
from starshelf.llm.packing import pack_documents
from starshelf.llm.quality import keep_accepted
from starshelf.llm.simhash import keep_one_of_each_group


def judge_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_accepted(docs, table(spark, folder, "labels"))


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return clean_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_contaminated(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, queries.tokenizer_definition("word_bpe_49k"))


# Every stage takes (spark, docs, folder); all but the last return documents with the columns they had.
STAGES = [
    ("quality classifier", judge_quality),
    ("line dedup", remove_passages),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
