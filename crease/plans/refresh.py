"""The warehouse refresh: new match documents go to bronze, then every later layer is rebuilt."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crease.plans import features, layers
from crease.schemas import schema
from crease.session import work_dir
from crease.sources import documents
from crease.sources.bronze import LANDED_TABLES, read_if_exists
from crease.sources.raw import Tables


def bronze_tables(spark: SparkSession, folder: str, bronze_dir: str) -> Tables:
    """The landed match tables of ``bronze_dir``, with the alias tables of ``folder``."""
    return Tables(spark, folder, {name: spark.read.schema(schema(name)).parquet(f"{bronze_dir}/{name}")
                                  for name in LANDED_TABLES})


def standing_bronze(spark: SparkSession, raw: Tables, warehouse_dir: str) -> str:
    """The folder of the warehouse's bronze tables, filled with the match tables of ``raw`` if there is none yet.

    The folder is noted in the warehouse only after all tables are copied, so a
    copy that breaks off is never taken for a filled one; the next run starts afresh.
    """
    noted = read_if_exists(spark, f"{warehouse_dir}/bronze_folder", "folder string")
    row = noted.first() if noted is not None else None
    if row is not None:
        return row.folder
    bronze_dir = f"{warehouse_dir}/bronze/{uuid.uuid4().hex}"
    for name in LANDED_TABLES:
        raw.get(name).write.parquet(f"{bronze_dir}/{name}")
    spark.createDataFrame([(bronze_dir,)], "folder string").coalesce(1).write.mode("append").parquet(
        f"{warehouse_dir}/bronze_folder")
    return bronze_dir


def refresh_warehouse_to(spark: SparkSession, folder: str, warehouse_dir: str) -> DataFrame:
    """Land the documents of ``folder`` in the warehouse, rebuild its layers and return the feature table.

    ``<warehouse_dir>/bronze`` lasts from run to run.  The first run fills it
    with the match tables of ``folder``; from then on only documents of
    matches it lacks add rows, so running again over the same files changes
    nothing.  Unreadable documents go to its quarantine table.  Each run
    writes ``silver``, ``gold`` and ``features`` to a new folder under
    ``<warehouse_dir>/runs``, so readers of an earlier run are not disturbed,
    and stops with an error if a gold key is null or repeated.
    """
    run_dir, raw = f"{warehouse_dir}/runs/{uuid.uuid4().hex}", Tables(spark, folder)
    bronze_dir = standing_bronze(spark, raw, warehouse_dir)
    documents.land_documents(spark, raw.match_files, bronze_dir)
    landed = bronze_tables(spark, folder, bronze_dir)
    layers.write_tables(layers.silver_tables(landed), f"{run_dir}/silver")
    layers.write_gold(landed, f"{run_dir}/gold")
    features.build_feature_table(landed).write.parquet(f"{run_dir}/features")
    return spark.read.parquet(f"{run_dir}/features")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table over old and newly dropped matches, in a fresh warehouse under the checkpoint root."""
    return refresh_warehouse_to(spark, folder, work_dir(spark, "warehouse"))
