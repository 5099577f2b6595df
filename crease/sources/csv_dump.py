"""CSV dumps of the match tables: typed bronze tables, with broken lines set aside.

A dump holds ``<table>.csv``, a file or a folder of files, each with a header
line.  Fields may hold line breaks in quotes, so a file is read by one task;
large dumps should come as many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.schemas import schema
from crease.sources.bronze import LANDED_TABLES

BROKEN = "_broken_line"


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The lines of one table with its declared types, or None if there is no such file.

    ``_broken_line`` holds the text of a line that has too few or too many fields or a value
    that does not fit its type, and is null otherwise.  Empty text becomes null; other text stays as it is.
    """
    declared = schema(name)
    reader = spark.read.schema(StructType([*declared.fields, StructField(BROKEN, StringType())])).options(
        header=True, multiLine=True, escape='"', dateFormat="yyyy-MM-dd", mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)
    try:
        lines = reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in declared.fields if isinstance(f.dataType, StringType)}
    return lines.withColumns(texts)


def load_dump_to(spark: SparkSession, dump_dir: str, bronze_dir: str) -> DataFrame:
    """Load the match tables of a dump as new Parquet tables under ``bronze_dir`` and profile them.

    All whole lines are loaded, repeated ones too.  Broken ones go to ``<bronze_dir>/broken_lines`` with their table
    and text; a table without a file is skipped.  One row per table and column: ``loaded_rows`` and ``broken_lines`` of the
    table, ``filled`` (non-null) and ``distinct_values`` of the column.
    """
    profiles = []
    for name in LANDED_TABLES:
        lines = read_csv(spark, f"{dump_dir}/{name}.csv", name)
        if lines is None:
            continue
        # written whole first: Spark only notices all faults of a line when it parses every field
        lines.write.parquet(f"{bronze_dir}/staged/{name}")
        staged = spark.read.schema(lines.schema).parquet(f"{bronze_dir}/staged/{name}")
        staged.where(F.col(BROKEN).isNull()).drop(BROKEN).write.parquet(f"{bronze_dir}/{name}")
        staged.where(F.col(BROKEN).isNotNull()).select(F.lit(name).alias("table_name"), F.col(BROKEN).alias("line")).write.mode(
            "append").parquet(f"{bronze_dir}/broken_lines")
        profiles.append(_profile(name, staged))
    if not profiles:
        return spark.createDataFrame([], "table_name string, column_name string, loaded_rows long, broken_lines long, "
                                         "filled long, distinct_values long")
    return reduce(DataFrame.unionByName, profiles)


def _profile(name: str, lines: DataFrame) -> DataFrame:
    loaded, columns = F.col(BROKEN).isNull(), schema(name).names
    figures = lines.agg(
        F.count_if(loaded).alias("loaded_rows"), F.count_if(~loaded).alias("broken_lines"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.when(loaded, F.col(c))).alias("filled"),
                           F.count_distinct(F.when(loaded, F.col(c))).alias("distinct_values")) for c in columns]).alias("c"))
    return figures.select(F.lit(name).alias("table_name"), "loaded_rows", "broken_lines", F.explode("c").alias("c")).select(
        "table_name", "c.column_name", "loaded_rows", "broken_lines", "c.filled", "c.distinct_values")
