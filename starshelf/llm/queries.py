"""Ready-to-run jobs over a folder of corpus tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starshelf.llm import (
    decontaminate,
    imatch,
    licenses,
    linechunks,
    maintext,
    neighbours,
    packing,
    quality,
    simhash,
    tokenalign,
    tokenfiles,
    warc,
)
from starshelf.llm.common import table
from starshelf.llm.encoding import read_tokenizer


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of all documents."""
    return licenses.license_report(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return decontaminate.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_definition(name: str) -> str:
    """A tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids, written to token files and read back."""
    return tokenfiles.token_round_trip(table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to WARC files and read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that other documents hold."""
    return linechunks.remove_repeated_chunks(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of all documents and of their edited forms."""
    return imatch.edit_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity scores of all documents."""
    return quality.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return maintext.extract_main_text(table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every twentieth one."""
    return neighbours.nearest_vectors(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents under two tokenizers, lined up."""
    model = tokenalign.read_piece_model(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return tokenalign.align_tokens(table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k"), model)
