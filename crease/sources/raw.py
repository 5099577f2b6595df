"""Reading the raw tables of a landing folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import RAW_DDL, schema


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a folder: ``<name>.parquet`` file or folder."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; declared tables get their declared schema."""
    reader = spark.read
    if name in RAW_DDL:
        reader = reader.schema(schema(name))
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, f).deliveries``."""

    def __init__(self, spark: SparkSession, folder: str, given: dict[str, DataFrame] | None = None):
        """``given`` tables are used in place of those of the folder."""
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(given or {})
        self._rows: dict[str, int] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def rows(self, name: str) -> int:
        """The number of rows of a table; for Parquet files it is in their footers."""
        if name not in self._rows:
            self._rows[name] = self.get(name).count()
        return self._rows[name]
