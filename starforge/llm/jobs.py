"""Jobs over a data folder: each applies one operator to a whole table.

Tables are Parquet files or folders named ``documents.parquet`` (doc_id, text, lang, source),
``embeddings.parquet`` (vec_id, embedding) and ``pages.parquet`` (page_id, url, html). Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    embedding_duplicates,
    fingerprints,
    language_mixture,
    license_scan,
    parity_join,
    piece_lattice,
    secret_scan,
    shard_propagation,
    source_divergence,
    token_files,
    warc_archive,
    window_packing,
)
from starforge.session import run_folder
from starforge.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest what each document holds there."""
    path = f"{run_folder(spark, 'tokens')}/documents"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    return parity_join.similarity_components(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates.vector_components(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = language_mixture.held_out(F.col("doc_id")).alias("held_out")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out)
    model = language_mixture.learn_languages(documents.where("not held_out"))
    found = language_mixture.detect_languages(documents.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of at most 4096 tokens."""
    return window_packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    model = piece_lattice.PieceModel.read(tokenizer_file("piece_bpe_32k.model"))
    return piece_lattice.encode_documents(read_table(spark, data_dir, "documents"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts, copies together."""
    placed = shard_propagation.balanced_shards(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text; for every hundredth id also the number of near copies among all documents."""
    rows = fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))
    return fingerprints.count_near(rows, F.col("doc_id") % 100 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest and all spans."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of each source is from the other sources, and the terms that set it apart."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list what each record says of its page."""
    path = f"{run_folder(spark, 'warc')}/pages"
    warc_archive.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
