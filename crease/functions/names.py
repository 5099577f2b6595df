"""Canonical team and venue names.

A raw name is trimmed, then looked up by exact alias in a seed map; names
absent from the map keep their trimmed spelling and null stays null.  The
seed maps are small fixed tables, so Spark's size check broadcasts them and
the lookup never shuffles the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def canonicalize(df: DataFrame, aliases: DataFrame, *columns: str) -> DataFrame:
    """Replace each named column of ``df`` by its canonical spelling."""
    for name in columns:
        lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
        df = (
            df.withColumn(name, F.trim(F.col(name)))
            .join(lookup, F.col(name) == F.col("_alias"), "left")
            .withColumn(name, F.coalesce(F.col("_canonical"), F.col(name)))
            .drop("_alias", "_canonical")
        )
    return df


def is_decided(winner: Column, result_type: Column) -> Column:
    """A match is decided when it has a winner and was not a tie or no result."""
    return winner.isNotNull() & ~F.coalesce(result_type.isin("tie", "no result"), F.lit(False))
