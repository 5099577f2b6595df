"""Ordered, per-key running computations that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  When one team, venue or player holds a large share of all rows that
task holds it too.  The operators here give the same exact answers while every
task sees a bounded slice:

``running_totals``
    Output: the 0-based position of every row within its key and the sums of
    chosen columns over all earlier rows of the key.  Rows are summed per key
    and coarse step of the order (a day, say); running sums over these few
    rows become offsets, and a window inside each (key, step) adds the rest.

``trailing_join``
    Given positions, aggregates over the up to ``depth`` rows before (or after)
    each row by emitting every source row to the ``depth`` target positions it
    contributes to and grouping on (key, target position).  Keys of that shuffle
    are unique per row, so a hot key spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: list[tuple[str, str]],
                  how: str = "inner") -> DataFrame:
    """Null-safe join of ``left`` and ``right`` on ``keys`` plus (left_col, right_col) pairs.

    The right side's key columns are renamed first, so the two sides never
    share column names (they may come from one lineage).
    """
    renamed = right
    conds = []
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
        conds.append(F.col(k).eqNullSafe(F.col(f"_rk{i}")))
    for lcol, rcol in extra:
        conds.append(F.col(lcol) == F.col(rcol))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk{i}" for i in range(len(keys))])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                   values: Sequence[str] = (), pos: str = "pos", suffix: str = "_before",
                   bounded: bool = False, step: Column | None = None) -> DataFrame:
    """Add ``pos`` and ``<value><suffix>`` columns, computed per key in ``order``.

    ``pos`` is the 0-based position of the row among the rows of its key;
    ``<value><suffix>`` is the sum of ``value`` over the rows of the key that
    come strictly earlier (0 when none; nulls add nothing).  ``order`` must be
    a total order within a key for the result to be deterministic.

    ``step`` cuts the order into coarse steps and must rise with it; it
    defaults to the first column of ``order``, such as the day.  Rows are
    summed per key and step, these few sums become offsets, and a window
    inside each step adds the rest, so no task holds all rows of a key.
    ``bounded`` says that the keys are small by nature, like the balls of an
    innings; one window over the key then does it.
    """
    keys, order_cols = list(keys), [_col(c) for c in order]
    if bounded:
        return _ordered(df, keys, order_cols, values, pos, suffix)
    rows = df.withColumn("_step", order_cols[0] if step is None else step)
    steps = rows.groupBy(*keys, "_step").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_t{i}") for i, v in enumerate(values)])
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = steps.select(
        *keys, "_step", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
        *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_o{i}") for i in range(len(values))])
    inside = _ordered(rows, [*keys, "_step"], order_cols, values, pos, suffix)
    joined = join_on_keys(inside, offsets, [*keys, "_step"], [])
    out = joined.withColumn(pos, (F.col("_base") + F.col(pos)).cast("long"))
    for i, v in enumerate(values):
        out = out.withColumn(f"{v}{suffix}", F.col(f"_o{i}") + F.col(f"{v}{suffix}"))
    return out.drop("_step", "_base", *[f"_o{i}" for i in range(len(values))])


def _ordered(df: DataFrame, keys: list[str], order_cols: list[Column], values: Sequence[str], pos: str,
             suffix: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(pos, (F.row_number().over(w) - 1).cast("long"))
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.coalesce(F.sum(v).over(prev), F.lit(0)))
    return out


def trailing_join(target: DataFrame, source: DataFrame, keys: Sequence[str], pos: str, depth: int,
                  aggregations: Sequence[Column], following: bool = False) -> DataFrame:
    """Left-join to every ``target`` row aggregates over nearby ``source`` rows.

    A source row at position p (same key) is visible to targets at p+1..p+depth,
    or at p-depth..p-1 when ``following``.  Inside ``aggregations`` the column
    ``_d`` holds the distance (1 = adjacent row).  Targets without any visible
    source row get nulls.
    """
    keys = list(keys)
    step = F.lit(-1) if following else F.lit(1)
    expanded = source.withColumn("_d", F.explode(F.sequence(F.lit(1), F.lit(depth)))).withColumn(
        "_target", F.col(pos) + step * F.col("_d")
    )
    grouped = expanded.groupBy(*keys, "_target").agg(*aggregations)
    return join_on_keys(target, grouped, keys, [(pos, "_target")], how="left").drop("_target")


def before_date_totals(events: DataFrame, keys: Sequence[str], date_col: str,
                       values: Sequence[str] = ()) -> DataFrame:
    """Per (keys, date) present in ``events``: how many events of the same keys
    fall on strictly earlier dates (``n_before``) and the sums of ``values``
    over them (``<value>_before``).

    Events are first summed per (key, day), so the ordered pass runs over daily
    rows only; per key there are at most as many of them as calendar days.
    """
    keys = list(keys)
    daily = events.groupBy(*keys, date_col).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(v) for v in values]
    )
    return running_totals(daily, keys, [date_col], ["n", *values], pos="_day_pos", bounded=True).drop("_day_pos", "n", *values)


def asof_totals(events: DataFrame, probes: DataFrame, keys: Sequence[str], date_col: str,
                values: Sequence[str] = ()) -> DataFrame:
    """As-of lookup: for each distinct (keys, date) of ``probes``, the count and
    sums of ``events`` of the same keys with a strictly earlier date.

    Probe rows are merged into the daily event rows with zero weight and sorted
    before events of their own date, so one running pass answers every probe.
    """
    keys = list(keys)
    daily = events.groupBy(*keys, date_col).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v).cast("double").alias(v) for v in values]
    ).withColumn("_kind", F.lit(1))
    marks = probes.select(*keys, date_col).distinct().select(
        *keys, date_col, F.lit(0).cast("long").alias("n"), *[F.lit(0.0).alias(v) for v in values],
        F.lit(0).alias("_kind"),
    )
    merged = daily.unionByName(marks)
    ran = running_totals(merged, keys, [date_col, "_kind"], ["n", *values], pos="_p", bounded=True)
    return ran.filter(F.col("_kind") == 0).drop("_p", "_kind", "n", *values)


def first_n(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], n: int,
            rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key in ``order`` with their 1-based ``rank``.

    The filter is on the row number itself, so Spark keeps only ``n`` rows per
    key and task before it shuffles, however long a key's history is.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order])
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
