"""Language-model scores of whole texts by a backoff automaton over word pairs.

The automaton has a root and a state for every word of the training texts. In a
word's state, a pair seen in training has an arc with the smoothed probability
of the next word; any other word takes the failure arc to the root, which costs
a fixed weight, and continues with the root's arc for that word. A text's score
is the sum of the log-probabilities along its path.

The counts behind the arcs are as large as the corpus, so no task holds them
all. Documents are dealt to blocks of a bounded number of words. Each block asks
for the counts of its own words and pairs, sorted by fingerprint; slices of that
order meet the same slices of all other blocks, are added up, and go back to
where they came from. A word or pair that occurs everywhere is still one number
for each block, so no key is hot.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.words import combine, word_fingerprints

_START, _END = np.uint64(0x517CC1B727220A95), np.uint64(0x2545F4914F6CDD1D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token with the one before it, and the n + 1 token offsets of the texts."""
    words, bounds = word_fingerprints(texts)
    tokens = np.insert(words, bounds[1:], _END)
    bounds = bounds + np.arange(len(bounds))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _START
    return tokens, before, bounds


def _count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _vocabulary(batches):
    for batch in batches:
        tokens, _, bounds = _tokens(batch["text"])
        train = np.repeat(batch["train"].to_numpy(zero_copy_only=False), np.diff(bounds))
        keys, n = _count(tokens[train])
        # One row, under no key, for all tokens: it sizes the blocks.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(keys.view(np.int64), 0), mask=np.append(np.zeros(len(keys), bool), True)),
             pa.array(np.append(n, len(tokens)))], ["key", "n"])


def _block_keys(texts: pa.Array) -> np.ndarray:
    """Sorted fingerprints of all words and pairs of a block."""
    tokens, before, _ = _tokens(texts)
    return _count(np.concatenate([tokens, combine(before, tokens)]))[0]


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, those of equal weight together: most are zero and compress to nothing."""
    return np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _slices(keys: np.ndarray, parts: int) -> np.ndarray:
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))


def _ask(parts: int):
    """A block's keys and their counts in its own training texts, in slices."""
    def of_block(table: pa.Table) -> pa.Table:
        keys = _block_keys(table["text"])
        tokens, before, _ = _tokens(table["text"].filter(table["train"]))
        own, n = _count(np.concatenate([tokens, combine(before, tokens)]))
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, own)] = n
        cuts = _slices(keys, parts)
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": pa.array(np.full(len(used), table["block"][0].as_py()), pa.int32()),
            "part": pa.array(used, pa.int32()),
            "keys": pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary()),
            "counts": pa.array([_packed(counts[cuts[i]:cuts[i + 1]]) for i in used], pa.binary()),
        })

    return of_block


def _answer(table: pa.Table) -> pa.Table:
    """Add up one slice over all blocks; each block gets the sums in its own order."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()])
    counts = np.concatenate([_unpacked(x) for x in table["counts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    sums = np.add.reduceat(counts[order], first)
    total = np.empty(len(keys), np.int64)
    total[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
    ends = np.cumsum([len(x) // 8 for x in table["keys"].to_pylist()])
    totals = [_packed(x) for x in np.split(total, ends[:-1])]
    return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array(totals, pa.binary())})


def _score(n_tokens: int, n_words: int, root_weight: float):
    """Walk the automaton over all texts of a block."""
    def of_block(docs: pa.Table, answers: pa.Table) -> pa.Table:
        keys = _block_keys(docs["text"])
        answers = answers.sort_by("part")
        totals = np.concatenate([_unpacked(x) for x in answers["totals"].to_pylist()])
        tokens, before, bounds = _tokens(docs["text"])
        seen = totals[np.searchsorted(keys, tokens)]
        root = np.log10((seen + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        # How often training left the state: as often as it read the word, or began a text.
        state = np.empty_like(seen)
        state[1:] = seen[:-1]
        state[bounds[:-1]] = totals[np.searchsorted(keys, _END)]
        pair = totals[np.searchsorted(keys, combine(before, tokens))]
        arc = np.log10((1 - root_weight) * pair / np.maximum(state, 1) + root_weight * 10.0 ** root)
        failure = math.log10(root_weight) + root
        step = np.where(pair > 0, arc, np.where(state > 0, failure, root))
        first = bounds[:-1]
        return pa.table({
            "id": docs["id"],
            "train": docs["train"],
            "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)),
            "base_score": pa.array(np.add.reduceat(root, first)),
            "score": pa.array(np.add.reduceat(step, first)),
        })

    return of_block


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                root_weight: float = 0.9, block_tokens: int = 2_000_000) -> DataFrame:
    """Log10-probability of every text under a model learned from the ``train`` rows.

    Texts are cut at spaces and the ASCII controls from tab to carriage return;
    A-Z count as a-z, and an end token closes each text. Returns, for every row
    of ``docs``: the id, ``train``, ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (word frequencies alone,
    half a count added to each) and ``score`` (the automaton's).
    ``root_weight`` is the share of a state's probability that its failure arc
    hands to the root. A null text is empty, a null ``train`` means false, and
    without training rows all tokens are equally unlikely. Other columns are
    not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    counted = rows.select("text", "train").mapInArrow(_vocabulary, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    n_tokens, n_words, n_all = counted.agg(
        F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.count("key"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")))).first()
    blocks = max(1, math.ceil((n_all or 0) / block_tokens))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(_ask(blocks), "block int, part int, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(_answer, "block int, part int, totals binary")
    id_type = rows.schema["id"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        _score(n_tokens or 0, n_words, root_weight),
        f"id {id_type}, train boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(n_tokens or 0).cast("bigint"))
