"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import work_dir


def per_text(function: Callable[[bytes], tuple], schema: str) -> Callable[[str | Column], Column]:
    """A column function that runs ``function`` on the UTF-8 bytes of each text and returns a struct.

    A null text is passed as empty bytes.  The result counts as
    non-deterministic for the optimizer only: a filter on it is then not
    copied below the projection, where every text would be read twice.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(text) for text in texts], columns=names)

    udf = F.pandas_udf(run, schema).asNondeterministic()
    return lambda column: udf(F.coalesce((F.col(column) if isinstance(column, str) else column).cast("binary"),
                                         F.lit(b"")))


def in_small_batches(operator: Callable) -> Callable:
    """Let the Python tasks that ``operator(docs, ...)`` runs get a thousand rows at a time, not ten thousand.

    Their memory then holds few texts and results at once.  Only steps that the
    operator itself writes or checkpoints are run within the call.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs):
        conf, setting = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
        usual = conf.get(setting)
        conf.set(setting, "1000")
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(setting, usual)
    return run


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for narrow tables that several later steps read: the texts behind
    them are parsed once, and a lost executor costs only a read.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of one group at a time from batches that are partitioned and sorted by ``keys``.

    Only one batch and one group are held at a time, so millions of small
    groups cost no more than the batches they arrive in.
    """
    held: list[dict[str, np.ndarray]] = []

    def joined() -> dict[str, np.ndarray]:
        return held[0] if len(held) == 1 else {c: np.concatenate([part[c] for part in held]) for c in held[0]}

    for batch in batches:
        if batch.empty:
            continue
        columns = {c: batch[c].to_numpy() for c in batch}
        changed = np.zeros(len(batch) - 1, bool)
        for key in keys:
            changed |= columns[key][1:] != columns[key][:-1]
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
        if held and any(held[-1][key][-1] != columns[key][0] for key in keys):
            yield joined()
            held = []
        for begin, end in zip(bounds, bounds[1:]):
            held.append({c: values[begin:end] for c, values in columns.items()})
            if end < len(batch):
                yield joined()
                held = []
    if held:
        yield joined()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
