"""Continuous ingestion of the match-document drop folder.

Each micro-batch of arriving files is parsed and landed with the batch
landing code; the earliest readable document of a match id is landed and
later files with that id add nothing, because landing skips ids already in
the bronze matches table.  Unreadable files go to the quarantine table once.
The checkpoint makes a stop and restart resume without landing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.schemas import schema
from crease.sources.documents import bronze_counts, land_documents


def read_json_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of (file_name, modified_at, body) from a folder of raw JSON files."""
    text = spark.readStream.option("wholetext", True).text(folder)
    return text.select(F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("body"))


def run_document_stream(spark: SparkSession, rows: DataFrame, bronze_dir: str, checkpoint_dir: str,
                        trigger_once: bool = True, interval: str = "5 minutes"):
    """Land a stream of drop-folder rows into the bronze tables under ``bronze_dir``."""
    writer = (rows.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, _batch_id: land_documents(spark, df, bronze_dir, keep="earliest")))
    if trigger_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=interval).start()


def stream_parquet_drop_table(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of drop-folder rows landed as Parquet files (oldest files first)."""
    return (spark.readStream.schema(schema("match_files")).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def streamed_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return bronze_counts(spark, bronze_dir)
