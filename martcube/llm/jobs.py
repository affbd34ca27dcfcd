"""The operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``, and returns a
DataFrame over the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcube.llm import (
    main_text,
    near_duplicates,
    order_minhash,
    packing,
    repeated_passages,
    secret_scan,
    source_mixing,
    suffix_tree,
    toxicity,
    vector_search,
    web_archive,
)
from martcube.session import scratch_path


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and describe the records."""
    path = scratch_path(spark, "archive")
    web_archive.write_archive(web_archive.page_records(spark.read.parquet(f"{folder}/pages.parquet")), path)
    return web_archive.record_fields(web_archive.read_archive(spark, path))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return vector_search.nearest_by_product(
        spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their slot in a mix of their sources."""
    return source_mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate class of every document."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents hold word for word."""
    return repeated_passages.repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return order_minhash.compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in all documents."""
    return secret_scan.describe_secrets(spark.read.parquet(f"{folder}/documents.parquet"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labels."""
    return toxicity.score_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return suffix_tree.score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
