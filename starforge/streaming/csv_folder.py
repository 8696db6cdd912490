"""Streaming a folder of CSV drops: each file is ingested exactly once, across restarts.

The file stream source records every file it has handed to a micro-batch in its checkpoint, so
after a stop the query resumes with the files it has not seen. Each micro-batch reads its
files, appends the records of accepted files to the raw table and lists rejected files in a
quarantine table, both in folders named after the batch id, so a replayed batch replaces its own
output instead of adding it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schema import USED_COLUMNS
from starforge.session import remove_run_folder, run_folder, stage
from starforge.sources import csv_files as CF
from starforge.streaming.feed import StreamPaths, _run

# Every batch costs some seconds of its own, so it takes files by their size, however small they are.
BYTES_PER_BATCH = 2 << 30


def ingest_folder(
    spark: SparkSession, folder: str, paths: StreamPaths, quarantine: str, files_per_trigger: int | None = None
) -> None:
    """Ingest every CSV file under ``folder`` not yet recorded in the checkpoint, in batches of ``BYTES_PER_BATCH`` or of so many files."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    stream = CF.text_lines(
        spark.readStream.option(*limit)
        .option("recursiveFileLookup", "true")
        .text(folder, lineSep="\n")
    )

    def write(lines: DataFrame, batch_id: int) -> None:
        scratch = run_folder(spark, "csv-batch")
        cells = stage(CF.file_cells(lines), f"{scratch}/cells")
        CF.file_records(cells).write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")
        rejected = CF.header_audit(cells, lines).where(~F.col("accepted")).select("file_name", "missing_columns", "damaged_records")
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        remove_run_folder(spark, scratch)

    q = (
        stream.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """All records ingested so far."""
    return spark.read.parquet(output).select("file_name", "record_no", *USED_COLUMNS)
