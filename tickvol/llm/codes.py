"""Compress vectors to short codes: one codebook index for each part of a vector.

Components are scaled to whole numbers and a vector is cut into equal parts. Each part
position has a codebook, learned by a few rounds of assigning every part to its nearest
entry and moving each entry to the mean of its parts. All arithmetic is exact, so the
codes do not depend on how the rows are spread over the cluster.

The nearest entry is found by equal-average search: entries are sorted by the sum of
their components, and the search moves outward from the part's own sum. Two vectors of
``width`` components whose sums differ by ``gap`` are at least ``gap^2 / width`` apart, so
it stops where that strictly exceeds the best distance found.

A learning round returns one row of sums per codebook entry and task; the codebooks
(entries x dimensions) are all that the driver holds.

Vectors that are null, empty or hold null or non-finite components are left out, as are
those of another length than the vector of the smallest id. Rows with equal ids are
separate vectors. An empty table gives empty codebooks and no codes. A component whose
scaled value exceeds 2^30 / width is an error, as its distances could overflow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMS = "part int, entry int, members long, totals array<long>"


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries as an array of parts x entries x components, for components scaled by ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all components in order, as comma-joined decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, vector_col: str, dimensions: int | None = None) -> DataFrame:
    """Rows with a vector of finite components (and of a given length)."""
    vector = vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    return vectors.where(fits & finite)


def _scaled(flat: np.ndarray, scale: int, shape: tuple[int, ...]) -> np.ndarray:
    values = np.floor(flat.astype(np.float64) * scale)
    if values.size and np.abs(values).max() > 2**30 // shape[-1]:
        raise ValueError(f"a component exceeds {2**30 // shape[-1] / scale}, so distances could overflow")
    return values.astype(np.int64).reshape(shape)


def nearest(book: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` for every row of ``parts``, and its squared distance.

    Among equally near entries the lowest index wins.
    """
    width = book.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    book, sums = book[order], book.sum(axis=1)[order]
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    best = np.full(len(parts), 2**62 // width)
    chosen = np.full(len(parts), len(book))
    searching = {1: np.arange(len(parts)), -1: np.arange(len(parts))}
    for step in range(len(book)):
        for direction, start in ((1, above), (-1, above - 1)):
            rows = searching[direction]
            at = start[rows] + direction * step
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            reachable = (own[rows] - sums[at]) ** 2 <= width * best[rows]
            rows, at = rows[reachable], at[reachable]
            distance = ((parts[rows] - book[at]) ** 2).sum(axis=1)
            index = order[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (index < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = distance[better], index[better]
            searching[direction] = rows
        if not len(searching[1]) and not len(searching[-1]):
            break
    return chosen, best


def _parts_of(batch: pa.RecordBatch, column: str, books: Codebooks) -> np.ndarray:
    """The vectors of a batch as part position x row x component."""
    count, _, width = books.entries.shape
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return _scaled(flat, books.scale, (batch.num_rows, count, width)).transpose(1, 0, 2)


def _first_entries(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int, scale: int
) -> Codebooks:
    def smallest(rows: DataFrame, count: int) -> list:
        vector = F.col(vector_col).cast("array<double>")
        return [r[0] for r in rows.orderBy(F.col(id_col).asc_nulls_last(), vector).select(vector).limit(count).collect()]

    first = smallest(usable(vectors, vector_col), 1)
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    chosen = np.array(smallest(usable(vectors, vector_col, len(first[0])), entries))
    shape = len(chosen), parts, len(first[0]) // parts
    return Codebooks(_scaled(chosen, scale, shape).transpose(1, 0, 2), scale)


def fit(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64,
    rounds: int = 2, scale: int = 256,
) -> Codebooks:
    """Learn codebooks from all vectors, starting from the vectors of the smallest ids."""
    books = _first_entries(vectors, id_col, vector_col, parts, entries, scale)
    if not books.dimensions:
        return books
    rows = usable(vectors, vector_col, books.dimensions).select(F.col(vector_col).cast("array<double>").alias("vector"))
    width = books.entries.shape[2]
    for _ in range(rounds):
        found = rows.mapInArrow(_member_sums(books), SUMS).groupBy("part", "entry").agg(
            F.sum("members"), *[F.sum(F.col("totals")[i]) for i in range(width)]
        )
        moved = books.entries.copy()
        for part, entry, members, *totals in found.collect():  # one row per entry
            moved[part, entry] = [total // members for total in totals]
        books = Codebooks(moved, scale)
    return books


def _member_sums(books: Codebooks):
    """Per task: the number and the component sums of the parts nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            for part, values in enumerate(_parts_of(batch, "vector", books)):
                chosen, _ = nearest(books.entries[part], values)
                np.add.at(totals[part], chosen, values)
                members[part] += np.bincount(chosen, minlength=members.shape[1])
        part, entry = np.nonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(members[part, entry]),
             pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))],
            names=["part", "entry", "members", "totals"],
        )

    return run


def encode(vectors: DataFrame, books: Codebooks, keep: list[str], vector_col: str = "embedding") -> DataFrame:
    """Codes of all usable vectors: the columns to ``keep``, ``codes`` (an index per part) and ``error``.

    ``error`` is the squared distance between the scaled vector and the entries that stand for it.
    """
    kept = [T.StructField(f"kept{i}", vectors.schema[name].dataType) for i, name in enumerate(keep)]
    schema = T.StructType([*kept, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    inputs = [vectors[name].alias(f.name) for name, f in zip(keep, kept)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(book, values) for book, values in zip(books.entries, _parts_of(batch, "vector", books))]
            codes = np.stack([chosen for chosen, _ in found], axis=1)
            ends = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel(), pa.int32())),
                 pa.array(sum(distance for _, distance in found), pa.int64())],
                names=schema.names,
            )

    rows = usable(vectors, vector_col, books.dimensions or -1)
    coded = rows.select(*inputs, rows[vector_col].cast("array<double>").alias("vector")).mapInArrow(run, schema)
    return coded.toDF(*keep, "codes", "error")
