"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
the last one returns their places in the sequences.  ``folder`` holds the
tables that stages learn from or compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontaminate, line_dedup, packing, quality_rules, simhash
from crease.llm.common import read_table, staged


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what passes the base limits and the learned quality rules."""
    decisions = quality_rules.fit_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(docs, decisions).where("kept").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that many sources share."""
    cleaned = line_dedup.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    marked = decontaminate.mark_contaminated(docs, read_table(spark, folder, "benchmark"))
    return marked.where(~F.col("contaminated")).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(packing.packing_input(docs))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_free),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs = staged(docs, f"stage-{number + 1}")
    return docs
