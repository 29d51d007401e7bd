"""Shards, pieces, vector codes and manifests of stored tables, against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from aerolith.llm import queries
from aerolith.llm.shards import interleave, write_shards
from aerolith.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks, nearest_entries, walsh

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sample_documents(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, "line\n" * rng.randint(0, 5) + "é" * rng.randint(0, 3), rng.choice(["en", None]), rng.choice(["a", "a", "a", "b", "É", "", None]), i % 7) for i in range(n)]
    rng.shuffle(rows)
    return rows


ODD_DOCUMENTS = [(5, "same", "en", "a", 4), (5, "same", "en", "a", 4), (5, "other\n", "en", "a", 4), (None, None, None, None, None),
                 (7, "x\ny " * 500_000, "en", "long", 1), (8, "", "en", "a", 0)]


def store(spark, rows, schema, folder, name):
    frame = spark.createDataFrame(rows, schema)
    for column in ("place", "width", "data", "row", "tree", "digest", "shard_", "n", "group", "code_and_error"):  # names that the operators use inside
        frame = frame.selectExpr("*", f"'x' AS {column}")
    frame.write.parquet(f"{folder}/{name}.parquet")


# ---------------------------------------------------------------- shards

@pytest.mark.parametrize("rows", [sample_documents(500), ODD_DOCUMENTS, []], ids=["many", "odd", "empty"])
def test_document_shards(spark, tmp_path, rows):
    store(spark, rows, DOCUMENT, tmp_path, "documents")
    got = queries.document_shards(spark, str(tmp_path)).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    assert all(r.law == "rows" and r.grown_shard is None and 0 <= r.shard < 24 for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in {r[3] for r in rows}:
        held = Counter(r.shard for r in got if r.source == source)
        share = sum(held.values()) / 24
        assert all(abs(held[s] - share) <= 2 for s in range(24))


def test_shards_repeat_for_a_seed_and_are_written_in_order(spark, tmp_path):
    rows = spark.createDataFrame(sample_documents(200), DOCUMENT).selectExpr("*", "map('a', 1) AS extra", "'old' AS slot")
    first = interleave(rows, 5, seed=1)
    again = interleave(rows.repartition(7), 5, seed=1)
    key = ("doc_id", "shard", "slot")
    assert sorted(first.select(*key).collect()) == sorted(again.select(*key).collect())
    assert sorted(first.select(*key).collect()) != sorted(interleave(rows, 5, seed=2).select(*key).collect())
    write_shards(first, f"{tmp_path}/shards", files=5)
    for shard in range(5):
        files = spark.read.parquet(f"{tmp_path}/shards/shard={shard}").selectExpr("slot", "_metadata.file_name AS file").collect()
        by_file = defaultdict(list)
        for slot, file in files:
            by_file[file].append(slot)
        assert all(s == sorted(s) for s in by_file.values())
        assert len(files) == 40


# ---------------------------------------------------------------- pieces

@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer models")
@pytest.mark.parametrize("rows", [[*ODD_DOCUMENTS, (9, "a \ufffd b  c", "en", "a", 7)], []], ids=["odd", "empty"])
def test_document_pieces(spark, tmp_path, rows):
    store(spark, rows, DOCUMENT, tmp_path, "documents")
    got = queries.document_pieces(spark, str(tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = Counter()
    for doc_id, text, *_ in rows:
        pieces = model.encode(text or "")
        want[doc_id, len(pieces), tuple(pieces), model.decode(pieces) == (text or "")] += 1
    assert Counter((r.doc_id, r.n_pieces, tuple(r.pieces), r.round_trip) for r in got) == want


# ---------------------------------------------------------------- vector codes

def plain_codes(rows):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = {r[0]: [[math.floor(4096 * x) for x in r[1][8 * p:8 * p + 8]] for p in range(8)] for r in kept}
    books = [[parts[r[0]][p] for r in kept[:16]] for p in range(8)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(6):
        for p in range(8):
            members = defaultdict(list)
            for x in parts.values():
                members[nearest(x[p], books[p])[1]].append(x[p])
            for i, some in members.items():
                books[p][i] = [sum(c) // len(some) for c in zip(*some)]
    found = {i: [nearest(x[p], books[p]) for p in range(8)] for i, x in parts.items()}
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    by_label = defaultdict(int)
    for i, _, label in kept:
        by_label[label] += sum(d for d, _ in found[i])
    return {(i, "".join(f"{e:02x}" for _, e in found[i]), sum(d for d, _ in found[i]), by_label[label], digest) for i, _, label in kept}


@pytest.mark.parametrize("n", [300, 5, 0])
def test_embedding_codes(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(64)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(1000, None, 1), (1001, [None] * 64, 1), (1002, [float("nan")] + [0.1] * 63, 1), (1003, [float("inf")] + [0.1] * 63, 1)]
    rows += [(-i - 1, rows[0][1] if n else None, 1) for i in range(3)]  # ties
    store(spark, rows, "vec_id bigint, embedding array<double>, label int", tmp_path, "embeddings")
    got = queries.embedding_codes(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == plain_codes(rows)


def test_transform_keeps_distances_and_pruning_the_nearest():
    rng = np.random.default_rng(3)
    for width in (1, 3, 8, 20):
        x, e = rng.integers(-50, 50, (400, width)), rng.integers(-50, 50, (16, width))
        x[:16], e[3] = e, e[2]
        plain = ((x[:, None] - e) ** 2).sum(2)
        scale = walsh(x).shape[1]
        assert (((walsh(x)[:, None] - walsh(e)) ** 2).sum(2) == scale * plain).all()
        which, distance = nearest_entries(x, e)
        assert (which == plain.argmin(1)).all() and (distance == plain.min(1)).all()
    changes = (np.diff(np.sign(walsh(np.eye(8, dtype=np.int64))), axis=0) != 0).sum(0)
    assert changes.tolist() == list(range(8))


def test_codes_decode_to_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 16))
    rows = [(i, (centres[i % 4] + rng.normal(scale=0.01, size=16)).tolist()) for i in range(80)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    books = fit_codebooks(vectors, parts=2, entries=4)
    for r in encode_vectors(vectors, books).collect():
        assert np.abs(decode_vectors([r.code], books)[0] - r.embedding).max() < 0.1


# ---------------------------------------------------------------- manifest

def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_manifest(rows):
    def leaf(row, text):
        values = (row[0], row[3], row[2], row[4], text)
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def climb(digests):
        """The top, and for each digest its neighbours by level with its place among them."""
        paths, spots = [[] for _ in digests], list(range(len(digests)))
        while len(digests) > 1:
            runs = [digests[i:i + 3] for i in range(0, len(digests), 3)]
            for path, i in zip(paths, spots):
                run = runs[i // 3]
                path.append((run[:i % 3], run[i % 3 + 1:]))
            spots = [i // 3 for i in spots]
            digests = [sha(*run) for run in runs]
        return digests[0], paths

    sources = defaultdict(list)
    for row in rows:
        changed = row[1]
        if row[0] is not None and row[1] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
            changed = row[1].replace("\n", "")
        sources[row[3]].append((row[0], leaf(row, row[1]), leaf(row, changed)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops, below = [], []
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        top, paths = climb([r[1] for r in sources[name]])
        tops.append(top)
        below.append(paths)
    root, above = climb(tops)
    out = Counter()
    for name, top, paths, rest in zip(names, tops, below, above):
        for (doc_id, digest, found), path in zip(sources[name], paths):
            for left, right in path + rest:
                found = sha(*left, found, *right)
            proof = sha(*(d for left, right in path + rest for d in left + right))
            out[doc_id, digest, top, root, proof, found, found == root] += 1
    return out


@pytest.mark.parametrize("rows", [sample_documents(1800), ODD_DOCUMENTS, ODD_DOCUMENTS[:1], []], ids=["many", "odd", "one", "empty"])
def test_document_manifest(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("aerolith.llm.manifest._HIGH", 8)  # few rows, yet low and high nodes
    store(spark, rows, DOCUMENT, tmp_path, "documents")
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == (plain_manifest(rows) if rows else Counter())
