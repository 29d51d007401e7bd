"""Near-duplicate documents by SimHash, found with a Gray-ordered index.

Fingerprints that differ in few bits are found without comparing all pairs.
Cut into one more band than the bits that may differ, two linked fingerprints
agree in at least one band, so each band value gathers its fingerprints in one
place. There they are sorted by Gray rank, which puts similar bit patterns side
by side, and grouped into a tree whose nodes hold the bits that all their
members share. A search goes down the tree, adds up the differing bits of each
node, and drops a whole group as soon as the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.components import connected_components
from aerolith.llm.words import text_bytes
from aerolith.workspace import job_dir

_FANOUT = 8
_FRONTIER = 1 << 20  # (fingerprint, node) pairs that a search holds at once
_HOT_BAND = 20_000   # fingerprints with one band value beyond which it is cut again
_SEED = 42


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of every text as unsigned 64-bit numbers."""
    out = np.zeros(len(texts), np.uint64)
    data, offsets = text_bytes(texts)
    digest = xxhash.xxh64_intdigest
    for i in range(len(texts)):
        words = data[offsets[i]:offsets[i + 1]].tobytes().lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        n = max(1, len(words) - shingle_words + 1)
        spans = zip(starts[:n].tolist(), ends[-n:].tolist())
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
        ones = np.zeros(64, np.int64)
        for at in range(0, n, 1 << 16):
            bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * ones > n).view(">u8")[0]
    return out


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text over its word shingles, as a bigint.

    A-Z count as a-z, shingles count as often as they occur, and a text with
    fewer words than a shingle is one shingle. Null and wordless texts give 0.
    """
    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, shingle_words).view(np.int64))

    return of_batch(text)


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray code's order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def _levels(bits: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The tree over sorted fingerprints, from single ones up to one node a group.

    A level has, by node: the mask of shared bits, their values, the first
    child and the number of children.
    """
    mask, value = np.full(len(bits), ~np.uint64(0)), bits
    levels = [(mask, value, np.arange(len(bits)), np.ones(len(bits), np.int64))]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        rank = np.arange(len(group)) - np.repeat(heads, np.diff(np.append(heads, len(group))))
        first = np.flatnonzero(rank % _FANOUT == 0)
        every, some = np.bitwise_and.reduceat(value, first), np.bitwise_or.reduceat(value, first)
        mask = np.bitwise_and.reduceat(mask, first) & ~(every ^ some)
        value = every & mask
        levels.append((mask, value, first, np.diff(np.append(first, len(group)))))
        group = group[first]
    return levels


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a and b, pairwise; a set is named by its smallest member."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(parent, a, b)
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def link_within(bits: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Index of the root of each fingerprint's set of linked ones.

    Two fingerprints are linked if they are of one group and differ in at most
    ``max_bits`` bits. Both arrays are sorted by group, then Gray rank.
    """
    levels = _levels(bits, group)
    parent = np.arange(len(bits))
    heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(heads, len(group)))
    root, size = np.repeat(np.arange(len(heads)), sizes), np.repeat(sizes, sizes)
    load = np.cumsum(np.where(size > 1, size, 0))
    at = 0
    while at < len(bits):
        to = max(at + 1, int(np.searchsorted(load, load[at] + _FRONTIER)))
        query = np.arange(at, to)
        query = query[size[query] > 1]
        at = to
        node, off = root[query], np.zeros(len(query), np.int64)
        seen = np.zeros(len(query), np.uint64)
        for mask, value, first, n in reversed(levels):
            # The bits that this node fixes and the nodes above it do not.
            off = off + np.bitwise_count((bits[query] ^ value[node]) & mask[node] & ~seen)
            near = off <= max_bits
            query, node, off = query[near], node[near], off[near]
            if mask is levels[0][0]:
                break
            seen, n = mask[node], n[node]
            child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[node], n)
            query, off, seen, node = np.repeat(query, n), np.repeat(off, n), np.repeat(seen, n), child
        later = node > query
        parent = _join_roots(parent, query[later], node[later])
    return parent


def _links(max_bits: int):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        bits, band = table["fingerprint"].to_numpy().view(np.uint64), table["band"].to_numpy()
        order = np.lexsort((_gray_rank(bits), band))
        bits, band = bits[order], band[order]
        root = link_within(bits, band, max_bits)
        moved = root != np.arange(len(bits))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bits[moved].view(np.int64)), pa.array(bits[root[moved]].view(np.int64))], ["a", "b"])

    return of_partition


def _bands(bits: Column, masks: list[int], salt: Column) -> Column:
    """One number for each mask: its place and the bits that it picks, told apart by ``salt``."""
    return F.array(*(F.xxhash64(salt, F.lit(i), bits.bitwiseAND(F.lit(m - (1 << 64) * (m >> 63)))) for i, m in enumerate(masks)))


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints (one bigint column) that differ in at most ``max_bits`` bits.

    Not every such pair is a row: each set of fingerprints linked within a band
    gives a star, which connects the same ones.
    """
    n = max_bits + 1
    runs = [((1 << 64 * (i + 1) // n) - 1) & ~((1 << 64 * i // n) - 1) for i in range(n)]
    nibbles = [sum(0xF << 4 * j for j in range(i, 16, n)) for i in range(n)]
    rows = (fingerprints.toDF("fingerprint").dropna().distinct()
            .withColumn("band", F.explode(_bands(F.col("fingerprint"), runs, F.lit(0)))))
    # A band value that very many share is cut again, across the first bands:
    # a linked pair also agrees in all nibbles of one of these.
    common = rows.groupBy("band").count().where(F.col("count") > _HOT_BAND).select("band", F.lit(True).alias("common"))
    again = F.when(F.col("common"), _bands(F.col("fingerprint"), nibbles, F.col("band"))).otherwise(F.array("band"))
    rows = rows.join(common, "band", "left").select("fingerprint", F.explode(again).alias("band"))
    return rows.repartition("band").mapInArrow(_links(max_bits), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs`` with its id, ``fingerprint`` (bigint)
    and ``component_id``: the smallest id among all documents that can be
    reached over links of at most ``max_bits`` differing bits. Documents
    without words have fingerprint 0 and are linked like any other. Rows with
    a null id are kept and never name a group, unless no member has an id.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "simhash", fresh=True)
    (docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint"))
     .write.parquet(path))
    known = spark.read.parquet(path)
    roots = connected_components(fingerprint_links(known.select("fingerprint"), max_bits))
    smallest = known.groupBy("fingerprint").agg(F.min("id").alias("least"))
    grouped = (smallest.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id")
    return known.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
