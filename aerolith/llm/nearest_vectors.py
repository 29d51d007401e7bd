"""Nearest vectors by largest inner product, as a join of matrix blocks.

Queries and candidates are cut into blocks and every query block meets every
candidate block in a task of its own. There the vectors are rounded to 8-bit
integers, whose products are exact and fast, and the rounding errors bound how
far a product can be off. Only pairs that may still be among the nearest are
computed again from the original vectors. Each task keeps a short list for each
query, and heaps merge the lists.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerolith.workspace import job_dir

_TILE = 1024  # rows of a product tile


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, one of them not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the lengths of the rounded rows and of the rests."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    near = codes * scale[:, None]
    return codes, scale, np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; single precision holds sums of 1,000 terms exactly."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1000):
        total += a[:, at:at + 1000].astype(np.float32) @ b[:, at:at + 1000].astype(np.float32).T
    return total


def nearest_in_block(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``k`` nearest rows of each query, and of all that tie with the last."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    q_codes, q_scale, q_near, q_rest = _quantised(queries)
    floor = np.full(len(queries), -np.inf)  # the k-th best certain score so far
    for at in range(0, len(rows), _TILE):
        tile = rows[at:at + _TILE]
        codes, scale, near, rest = _quantised(tile)
        guess = _product(q_codes, codes) * q_scale[:, None] * scale
        # |xy - x'y'| <= |x'||y - y'| + |x - x'||y|, and room for the arithmetic itself.
        slack = (q_near[:, None] * rest + q_rest[:, None] * (near + rest)) * (1 + 1e-9) + 1e-12 * q_near[:, None] * near
        low = guess - slack
        if len(tile) >= k:
            floor = np.maximum(floor, np.partition(low, len(tile) - k, axis=1)[:, len(tile) - k])
        q, r = np.nonzero(guess + slack >= floor[:, None])
        for part in range(0, len(q), 1 << 16):
            a, b = q[part:part + (1 << 16)], r[part:part + (1 << 16)]
            found.append((a, b + at, np.einsum("ij,ij->i", queries[a], tile[b])))
    q, r, score = (np.concatenate([f[i] for f in found]) for i in range(3))
    # Keep k for each query, and every row that ties with the last of them.
    order = np.lexsort((-score, q))
    q, r, score = q[order], r[order], score[order]
    first = np.searchsorted(q, np.arange(len(queries)))
    last = np.minimum(first + k, np.append(first[1:], len(q))) - 1
    keep = score >= score[last][q]
    return q[keep], r[keep], score[keep]


def _search(k: int):
    def of_blocks(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "scores": pa.array([], pa.list_(pa.float64()))})
        if not queries.num_rows or not rows.num_rows:
            return empty
        ids = rows["ids"].combine_chunks()
        sizes = np.diff(ids.offsets.to_numpy())
        q, r, score = nearest_in_block(_matrix(queries["vector"]), _matrix(rows["vector"]), k + 1)
        n = sizes[r]
        starts = ids.offsets.to_numpy()[r]
        members = ids.values.to_numpy()[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts, n)]
        q, score = np.repeat(q, n), np.repeat(score, n)
        own = members == queries["query_id"].to_numpy()[q]
        q, score, members = q[~own], score[~own], members[~own]
        order = np.lexsort((members, -score, q))
        q, score, members = q[order], score[order], members[order]
        first = np.searchsorted(q, np.arange(queries.num_rows))
        keep = np.arange(len(q)) - first[q] < k
        q, score, members = q[keep], score[keep], members[keep]
        ends = pa.array(np.searchsorted(q, np.arange(queries.num_rows + 1)), pa.int32())
        return pa.table({"query_id": queries["query_id"], "ids": pa.ListArray.from_arrays(ends, pa.array(members)),
                         "scores": pa.ListArray.from_arrays(ends, pa.array(score))})

    return of_blocks


def _merge(k: int):
    """Merge the short lists of each query; rows come sorted by query."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            yield from zip(b["query_id"].to_pylist(), b["ids"].to_pylist(), b["scores"].to_pylist())

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        columns = ["query_id", "rank", "id", "score"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

        for query, some in groupby(lists(batches), key=lambda row: row[0]):
            merged = heapq.merge(*(zip((-s for s in scores), ids) for _, ids, scores in some))
            rows += [(query, rank, i, -s) for rank, (s, i) in zip(range(1, k + 1), merged)]
            if len(rows) > 10_000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    return of_partition


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    query_block: int = 4096, row_block: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    Both tables have a bigint id and an array of numbers. Returns ``query_id``,
    ``rank`` from 1, the id and ``score`` (double). Ties go to smaller ids, and
    a vector with the query's own id is no candidate. Vectors that are null,
    zero or hold a null or non-finite component take no part, nor do null ids;
    rows that repeat an id and its vector count once. Only vectors of one
    length are compared. Other columns are not read.
    """
    spark = vectors.sparkSession

    def cleaned(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct())

    # Equal vectors have equal scores, so the k + 1 smallest ids stand for all of them.
    rank = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    path = job_dir(spark, "distinct-vectors", fresh=True)
    (cleaned(vectors).withColumn("rank", rank).where(F.col("rank") <= k + 1)
     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).write.parquet(path))
    rows, asked = spark.read.parquet(path), cleaned(queries).withColumnRenamed("id", "query_id")
    down, across = math.ceil(max(1, asked.count()) / query_block), math.ceil(max(1, rows.count()) / row_block)

    def cell(df: DataFrame, own: Column, other: str, n: int) -> DataFrame:
        return df.withColumns({"own": own.cast("int"), "length": F.size("vector")}).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    left = cell(asked, F.pmod(F.xxhash64("query_id", "vector"), F.lit(down)), "column", across).withColumnRenamed("own", "line")
    right = cell(rows, F.pmod(F.xxhash64("vector"), F.lit(across)), "line", down).withColumnRenamed("own", "column")
    at = ["length", "line", "column"]
    lists = left.groupBy(*at).cogroup(right.groupBy(*at)).applyInArrow(_search(k), "query_id bigint, ids array<bigint>, scores array<double>")
    merged = lists.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        _merge(k), "query_id bigint, rank int, id bigint, score double")
    return merged.withColumnRenamed("id", id_col)
