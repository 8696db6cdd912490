"""Token files: documents as lists of token ids in Parquet, in ascending order of document id.

Each file holds the columns ``doc_id``, ``file_no``, ``file_start`` (ids before the document in its
file), ``n_tokens`` and ``tokens``. Token ids are dictionary encoded, and pages are small and
indexed, so a reader fetches the metadata alone or the tokens of a few documents without
touching the rest.

Nulls and odd rows: a null or empty text holds only the end id; a null document id sorts first;
repeated ids and repeated rows each keep a row of their own; other columns of the input are
ignored; an empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.vocabulary import id_lists, word_ids

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),  # bytes of a row group
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.column.index.enabled": "true",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode every whole text and write the token files at ``path``.

    Only the texts are shuffled (by ranges of the document id); they are encoded behind that
    shuffle, in the task that writes them.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, file_no, start = word_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [table.of_text(text, end_id) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], "int64")
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([file_no] * len(ids), pa.int32()), pa.array(starts), pa.array(sizes), id_lists(ids)],
                ["doc_id", "file_no", "file_start", "n_tokens", "tokens"],
            )

    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "doc_id long, file_no int, file_start long, n_tokens long, tokens array<int>"
    ordered.mapInArrow(encode, schema).write.options(**PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``."""
    files = spark.read.parquet(path)
    # One row per file, however many documents there are.
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return files.join(F.broadcast(offsets), "file_no").select(
        "doc_id", (F.col("_before") + F.col("file_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, their CRC-32 as little-endian unsigned 32-bit integers."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
