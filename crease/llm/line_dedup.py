"""Removal of lines that repeat across many sites.

Every distinct line keeps a small HyperLogLog sketch of the sites it was seen
on; the sketches merge by aggregation, so a line shared by a third of the
corpus costs one small buffer per task.  The sketch decides only clear cases:
lines whose estimate is near the threshold get an exact distinct count.
Lines spread over enough sites are boilerplate and are removed everywhere
but in the document with the smallest id, so no text leaves the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import staged

SKETCH_ERROR = 0.2  # relative standard deviation of the sketch: 32 registers
CLEAR = 3 * SKETCH_ERROR  # beyond this distance from the threshold an estimate is trusted
NOT_BLANK = r"[^\s\p{Z}]"
OUTER = " \t\r\v\f"  # what may surround a line without making it another one


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(OUTER)))


def site_lines(docs: DataFrame, site: str) -> DataFrame:
    """(doc_id, site, line): a hash of each distinct trimmed line that is not blank."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_BLANK))
    return docs.select("doc_id", F.col(site).alias("site"),
                       F.explode(F.array_distinct(F.transform(lines, _line_hash))).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_doc) of the lines seen on at least ``min_sites`` sites."""
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
                                       F.min("doc_id").alias("first_doc"))
    likely = staged(spread.where(F.col("sites") >= min_sites * (1 - CLEAR)), "likely-lines")
    near = likely.where(F.col("sites") < min_sites * (1 + CLEAR))
    exact = (
        lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    clear = likely.where(F.col("sites") >= min_sites * (1 + CLEAR)).select("line", "first_doc")
    return clear.unionByName(near.join(exact, "line", "left_semi").select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Documents without the lines that appear on at least ``min_sites`` sites.

    Adds ``n_removed``, the number of removed lines.  Lines are compared
    without outer blanks, tabs and carriage returns, however short they are; blank lines, which
    part paragraphs, are never removed.  A row without a site counts for no
    site, and one without an id keeps all its lines.  A null text stays null;
    a text may become empty; repeated rows are treated alike; all other
    columns pass through.
    """
    lines = staged(site_lines(docs, site), "site-lines")
    drop = (
        lines.join(widespread_lines(lines, min_sites), "line").where(F.col("doc_id") != F.col("first_doc"))
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_drop"))
    )
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("_drop", _line_hash(line)))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_removed")]
    # The narrow side is hashed so that the texts need no sort.
    joined = docs.join(drop.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"), "left")
    cleaned = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    result = joined.select(*columns, "text", cleaned.alias("_text"), "_drop")
    removed = F.when(F.col("_drop").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept))
    return result.withColumn("n_removed", removed.cast("long")).drop("text", "_drop").withColumnRenamed("_text", "text")
