"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become integers, and everything after that is exact. Distances are
taken after a Walsh-Hadamard transform, which multiplies all squared distances
by the padded length of a part and gathers most of a difference in the first
terms. The squares are summed in the order of sequency (how often the sign
changes), and an entry is left out as soon as its sum exceeds the whole distance
of another one. Codebooks are small, so every task gets them; each round of
learning adds up the parts of all vectors on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS = 8192  # vectors compared at once, which bounds the working arrays


def _butterfly(x: np.ndarray) -> np.ndarray:
    n, half = x.shape[-1], 1
    while half < n:
        pairs = x.reshape(*x.shape[:-1], n // (2 * half), 2, half)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack((a + b, a - b), -2).reshape(x.shape)
        half *= 2
    return x


@lru_cache
def _by_sequency(n: int) -> np.ndarray:
    signs = _butterfly(np.eye(n, dtype=np.int64))
    return np.argsort((signs[1:] != signs[:-1]).sum(0))


def walsh(x: np.ndarray) -> np.ndarray:
    """Transform of integer rows, filled up with zeros to a power of two, in the order of sequency."""
    n = 1 << (x.shape[-1] - 1).bit_length()
    padded = np.zeros((*x.shape[:-1], n), np.int64)
    padded[..., :x.shape[-1]] = x
    return _butterfly(padded)[..., _by_sequency(n)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and the squared distance to it; of equal ones the first."""
    x, e = walsh(parts), walsh(entries)
    scale, head = x.shape[1], min(2, x.shape[1])
    sums = ((x[:, None, :head] - e[None, :, :head]) ** 2).sum(2)
    limit = ((x - e[sums.argmin(1)]) ** 2).sum(1)
    rows, which = np.nonzero(sums <= limit[:, None])
    sums = sums[rows, which]
    for term in range(head, scale):
        sums = sums + (x[rows, term] - e[which, term]) ** 2
        left = sums <= limit[rows]
        rows, which, sums = rows[left], which[left], sums[left]
    # Every part keeps one entry at least, and its entries stand in their order.
    starts = np.searchsorted(rows, np.arange(len(x)))
    least = np.minimum.reduceat(sums, starts) if len(x) else sums
    hits = np.flatnonzero(sums == least[rows])
    return which[hits[np.searchsorted(rows[hits], np.arange(len(x)))]], least // scale


def _integers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Scaled and floored vectors: rows by parts by components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1 or (len(lengths) and (lengths[0] % parts or not lengths[0])):
        raise ValueError(f"vectors need one common length that {parts} divides, not {lengths.tolist()}")
    width = int(lengths[0]) // parts if len(lengths) else 1
    scaled = np.floor(values * scale)
    if len(scaled) and np.abs(scaled).max() >= (1 << 30) / (2 * width):
        raise ValueError("components are too large for exact distances in 64 bits")
    return scaled.astype(np.int64).reshape(-1, parts, width)


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, _ROWS):
        yield batch.slice(at, _ROWS)


def _sums(books: np.ndarray, scale: int):
    """Sum and number of the parts that each entry is nearest to, as one long row of numbers."""
    parts, entries, width = books.shape

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in (c for b in batches for c in _chunks(b)):
            x = _integers(batch["vector"], scale, parts)
            for p in range(parts):
                nearest, _ = nearest_entries(x[:, p], books[p])
                np.add.at(total[p], nearest, np.concatenate((x[:, p], np.ones((len(x), 1), np.int64)), 1))
        spots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(spots), pa.array(total.ravel()[spots])], ["spot", "total"])

    return of_batches


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks of all vectors: ``parts`` by entries by components, as integers.

    The vectors with the smallest ids give the first entries. In each round,
    every entry becomes the floored mean of the parts nearest to it; an entry
    without any stays. Null vectors and those with a null or non-finite
    component are left out; null ids come last. Fewer vectors than ``entries``
    give as many entries, and an empty table gives none.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 1), np.int64)
    books = _integers(first["vector"].combine_chunks(), scale, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        added = kept.select("vector").mapInArrow(_sums(books, scale), "spot bigint, total bigint").groupBy("spot").agg(F.sum("total"))
        for spot, value in added.collect():  # one number for each component of an entry
            total.ravel()[spot] = value
        n = total[..., -1:]
        books = np.where(n > 0, total[..., :-1] // np.maximum(n, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding", scale: int = 4096) -> DataFrame:
    """Usable vectors' rows with ``code``, two hex digits for each part, and ``error``, the squared distance to it.

    All other columns stay as they are; input columns named ``code`` or
    ``error`` are replaced.
    """
    rows = vectors.where(_usable(F.col(vector_col))).drop("code", "error")

    @F.arrow_udf("code string, error bigint")
    def encoded(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        for at in range(0, len(column), _ROWS):
            x = _integers(column[at:at + _ROWS], scale, len(books))
            found = [nearest_entries(x[:, p], books[p]) for p in range(len(books))]
            digits = np.stack([which for which, _ in found], 1).astype(np.uint8).tobytes().hex()
            codes += [digits[i:i + 2 * len(books)] for i in range(0, len(digits), 2 * len(books))]
            errors.append(sum(error for _, error in found))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))], ["code", "error"])

    return rows.withColumn("code_and_error", encoded(F.col(vector_col))).select(*rows.columns, "code_and_error.*")


def decode_vectors(codes: list[str], books: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vectors that codes stand for."""
    which = np.array([list(bytes.fromhex(c)) for c in codes], np.int64).reshape(-1, len(books))
    return np.concatenate([books[p][which[:, p]] for p in range(len(books))], 1) / scale
