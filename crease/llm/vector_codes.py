"""Vector codes: each part of a vector becomes the number of the nearest entry in a learned codebook.

All arithmetic is exact, so the codes are the same on every machine and for
every way the rows are dealt to tasks.  Components are integers.  Dot products
run as floating-point matrix products of limbs, pieces of the integers so
small that every sum stays below 2^53, and are put together again as integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import staged

EXACT = 53  # bits that a float64 holds exactly


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into floats of at most ``bits`` bits, lowest first; the last one carries the sign."""
    parts = []
    while values.size and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        parts.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*parts, values.astype(np.float64)]


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exact as long as the result fits 64 bits."""
    bits = (EXACT - max(left.shape[1] - 1, 1).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            total += (a @ b.T).astype(np.int64) << np.int64(bits * (i + j))
    return total


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each row, and its squared distance."""
    distance = (entries * entries).sum(1) - 2 * exact_product(parts, entries)
    chosen = distance.argmin(1)
    return chosen, distance[np.arange(len(parts)), chosen] + (parts * parts).sum(1)


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry e of part p, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def decimals(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integer_vectors(vectors: DataFrame, vector: str, width: int, scale: int) -> DataFrame:
    """Add ``components``: floor(scale * x) per component, or null where a vector cannot be coded exactly.

    That is one of another length, or with a component so large that squared distances might not fit 64 bits.
    """
    most = 2 ** ((62 - (4 * width).bit_length()) // 2)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = (F.size(vector) == width) & F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < most)
    return vectors.withColumn("components", F.when(fits, scaled))


def fit(vectors: DataFrame, width: int, scale: int, parts: int = 8, entries: int = 16, rounds: int = 6,
        order: str = "vec_id") -> Codebooks:
    """Learn codebooks from all ``components``, starting from the rows with the smallest ``order``.

    In each round every part goes to its nearest entry, and an entry moves to
    the floor of the mean of its parts; an entry without parts stays.  Tasks
    send only sums per entry, so what reaches the driver does not grow.
    """
    usable = vectors.where(F.col("components").isNotNull())
    start = usable.where(F.col(order).isNotNull()).orderBy(order, "components").limit(entries).select("components").collect()
    books = np.array([r.components for r in start], np.int64).reshape(len(start), parts, width // parts).swapaxes(0, 1)
    if not start:
        return Codebooks(books, scale)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(books.shape, object)
        count = np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), width).reshape(-1, *books.shape[::2])
            for part in range(parts):
                chosen, _ = nearest(rows[:, part], books[part])
                once = np.eye(books.shape[1], dtype=np.int64)[chosen]
                total[part] += exact_product(once.T, rows[:, part].T)
                count[part] += once.sum(0)
        yield pa.RecordBatch.from_pydict({
            "cell": np.arange(count.size), "n": count.ravel(),
            "total": [[str(x) for x in cell] for cell in total.reshape(count.size, -1)]})

    for _ in range(rounds):
        found = usable.select("components").mapInArrow(sums, "cell long, n long, total array<string>")
        moved = books.reshape(-1, width // parts).copy()
        cells = found.where(F.col("n") > 0).select("cell", "n", F.posexplode("total").alias("at", "x")).groupBy(
            "cell", "at").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
        for cell in cells.collect():
            moved[cell.cell, cell["at"]] = int(cell.x) // cell.n
        books = moved.reshape(books.shape)
    return Codebooks(books, scale)


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``code``, two hexadecimal digits per part, and ``error``, the squared distance to the coded vector.

    Both are null where ``components`` is.  The other columns stay, but ``components`` goes.
    """
    parts, _, size = books.entries.shape

    def run(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": pd.Series(None, index=column.index, dtype=object),
                            "error": pd.Series(pd.NA, index=column.index, dtype="Int64")})
        some = column.notna()
        if some.any():
            rows = np.stack(column[some].tolist()).astype(np.int64).reshape(-1, parts, size)
            found = [nearest(rows[:, part], books.entries[part]) for part in range(parts)]
            codes = np.stack([chosen for chosen, _ in found], 1).astype(np.uint8)
            out.loc[some, "code"] = [row.tobytes().hex() for row in codes]
            out.loc[some, "error"] = np.sum([error for _, error in found], 0)
        return out

    coded = F.pandas_udf(run, "code string, error long")("components")
    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in ("components", "code", "error")]
    return vectors.withColumn("_coded", coded).select(*kept, "_coded.code", "_coded.error")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             vector: str = "embedding", order: str = "vec_id") -> tuple[DataFrame, Codebooks]:
    """The rows of ``vectors`` with code and error in place of the vector, and the codebooks.

    Rows whose vector is null or holds a null or non-finite component are
    dropped.  The length of vectors is that of the row with the smallest
    ``order``; it must be a multiple of ``parts``.  Vectors of another length,
    and those with components beyond exact 64-bit distances, get a null code
    and error and do not shape the codebooks.  Repeated rows count as often as
    they occur; with fewer rows than ``entries`` the codebooks are shorter.
    """
    number = F.col(vector).cast("array<double>")
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0))
    first = usable.orderBy(F.asc_nulls_last(order)).select(F.size(vector)).first()
    width = first[0] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    kept = usable.select(*[F.col(f"`{c}`") for c in vectors.columns if c != "components"])
    whole = staged(integer_vectors(kept, vector, width, scale).drop(vector), "integer-vectors")
    books = fit(whole, width, scale, parts, entries, rounds, order)
    if not books.entries.size:
        return whole.drop("components", "code", "error").withColumns(
            {"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}), books
    return encode(whole, books), books
