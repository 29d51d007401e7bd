"""Toxicity score of texts by sparse logistic regression on hashed word patterns.

A text's features are its words, its neighbouring word pairs and its pairs with
one word between, each present or absent, hashed to a fixed number of slots.
The FTRL-proximal learner keeps a learning rate for each slot and sets the
weights of uninformative ones to exactly zero, so the weights are a small
vector of fixed length that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.words import combine, slices, word_fingerprints

_SKIP = np.uint64(0xA5A5A5A5A5A5A5A5)


def _slots(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every feature occurrence of every text, and the text it is in."""
    words, bounds = word_fingerprints(texts)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    slots, owners = [words], [text]
    for gap, salt in ((1, np.uint64(0)), (2, _SKIP)):
        same = text[gap:] == text[:-gap]
        slots.append(combine(words[:-gap][same] ^ salt, words[gap:][same]))
        owners.append(text[gap:][same])
    return (np.concatenate(slots) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


def _distinct(slots: np.ndarray, owners: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = (owners << bits) | slots
    both.sort()  # in place, where np.unique would build a hash table of several times the size
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    both = both[new]
    return both & ((1 << bits) - 1), both >> bits


def _features(bits: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(s.start, s.stop - s.start) for b in batches for s in slices(b["text"])):
            slots, owners = _distinct(*_slots(batch["text"], bits), bits)
            ends = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slots, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["label"], batch["order"], lists], ["label", "order", "slots"])

    return of_batches


def _train(bits: int, passes: int, rate: float, smoothing: float, l1: float, l2: float):
    """FTRL-proximal over the rows of one table, in their order."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, lists, texts_with = [], [], np.zeros(1 << bits, np.int32)
        for batch in batches:
            labels += batch["label"].to_pylist()
            lists.append(batch["slots"])
            # A text names each of its slots once.
            np.add.at(texts_with, lists[-1].flatten().to_numpy(), 1)
        # A visit moves a slot by less than one while it has no weight, so slots
        # of too few texts can never leave zero.
        useful = texts_with * passes > l1
        rows = []
        for of_batch in lists[::-1]:
            # One array for all texts of a batch; what it came from is let go at once.
            slots, ends = of_batch.flatten().to_numpy(), np.cumsum(of_batch.value_lengths().to_numpy())
            kept = useful[slots]
            cuts = np.concatenate(([0], np.cumsum(kept)))[ends]
            rows.append(np.split(slots[kept], cuts[:-1]))
            lists.pop()
            del of_batch, slots, kept
        rows = [slots for some in rows[::-1] for slots in some]
        # The last slot is the intercept, which is not drawn to zero.
        z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
        weigh = np.full(len(z), l1)
        weigh[-1] = 0.0

        def weights(i):
            pull = np.maximum(np.abs(z[i]) - weigh[i], 0.0)
            return -np.sign(z[i]) * pull / ((smoothing + np.sqrt(n[i])) / rate + l2)

        for _ in range(passes):
            for slots, label in zip(rows, labels):
                i = np.append(slots, len(z) - 1)
                w = weights(i)
                error = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                z[i] += error - (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / rate * w
                n[i] += error * error
        w = weights(np.arange(len(z)))
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], ["slot", "weight"])

    return of_batches


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 20_000,
                 bits: int = 20, passes: int = 5, rate: float = 0.5, smoothing: float = 1.0,
                 l1: float = 6.0, l2: float = 0.1) -> np.ndarray:
    """Weights of a classifier learned from the texts that ``labels`` marks.

    ``labels`` has the id and a label of 0 or 1. At most ``max_rows`` labels
    are used, those with the smallest hash of their id, which is a random
    choice that reruns repeat. Null ids and labels are skipped, null texts
    count as empty. ``l1`` should exceed
    ``passes``, so that a word seen in one text alone gets no weight. Returns 2**``bits``
    weights and the intercept; without any labelled row all are 0, which
    scores every text 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .withColumn("order", F.xxhash64("id", "label")).orderBy("order").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    weights = np.zeros((1 << bits) + 1)
    # The chosen labels are few by definition; the texts stay where they are read.
    learned = (texts.join(F.broadcast(chosen), "id").select("text", "label", "order")
               .mapInArrow(_features(bits), "label double, order bigint, slots array<int>")
               .repartition(1).sortWithinPartitions("order")
               .mapInArrow(_train(bits, passes, rate, smoothing, l1, l2), "slot bigint, weight double"))
    for slot, weight in learned.collect():  # at most one row per slot
        weights[slot] = weight
    return weights


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is toxic, from all of its words; null counts as empty."""
    bits = (len(weights) - 1).bit_length() - 1
    kept = weights.astype(np.float32)

    def scores(texts: pa.Array) -> np.ndarray:
        slots, owners = _slots(texts, bits)
        used = kept[slots] != 0
        slots, owners = _distinct(slots[used], owners[used], bits)
        total = np.bincount(owners, weights[slots], len(texts)) + weights[-1]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(scores(texts[s]) for s in slices(texts))]))

    return of_batch(text)
