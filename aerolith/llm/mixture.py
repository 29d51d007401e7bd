"""Mix documents so that every source gives a wanted number of words.

Entropy balancing finds a rate for each document: of all rates that meet the
sources' word targets, the ones closest to equal treatment. They tilt
exponentially with a document's size, by one multiplier for each source, and
stay below the allowed number of copies. The multipliers solve a convex problem
by Newton's method; a step is one aggregation over the counts of documents by
source and size. Rates are then rounded to whole copies such that the words
taken from a source stay near its target.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerolith.workspace import job_dir

_WORD = r"[^\x20\x09-\x0D]+"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_targets(totals: DataFrame, weights: list[float], share: float, max_copies: int) -> DataFrame:
    """Words wanted from each source of ``totals`` (``source``, ``source_size``).

    The sources, by code point with null last, weigh as ``weights`` says,
    repeating, and share ``share`` times all words. A target stops at
    ``max_copies`` times the source's words; what is over is shared again.
    Adds ``target``.
    """
    # A source's place is its place within a range of names plus the sizes of the ranges before.
    key = [F.col("source").isNull(), F.col("source")]
    ranged = _written(totals.repartitionByRange(*key).withColumn("range", F.spark_partition_id()), "source-ranges")
    before = ranged.groupBy("range").count().select(
        "range", (F.sum("count").over(W.orderBy("range")) - F.col("count")).alias("before"))
    place = F.col("before") + F.row_number().over(W.partitionBy("range").orderBy(*key)) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))).cast("int"))
    weighed = _written(ranged.join(before, "range").withColumn("weight", weight).drop("range", "before"), "source-weights")
    # All targets are the same multiple of their weights, but for sources that
    # reach their limit first. The multiple rises with what those leave over.
    limit = F.col("source_size") * float(max_copies)
    wanted, level = share * (weighed.agg(F.sum("source_size")).first()[0] or 0), 0.0
    while True:
        full = limit <= level * F.col("weight")
        given, weight_left = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (wanted - (given or 0.0)) / weight_left if weight_left else level
        if higher <= level * (1 + 1e-12):
            return weighed.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))).drop("weight")
        level = higher


def _rate(tilt: Column, max_copies: int) -> Column:
    return max_copies / (1 + (max_copies - 1) * F.exp(-F.greatest(F.lit(-600.0), F.least(F.lit(600.0), tilt))))


def balance(groups: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-6, max_steps: int = 50) -> DataFrame:
    """Rates at which each source's documents add up to its target.

    ``groups`` has ``key``, ``size`` and ``n``: documents by source and size.
    ``targets`` has ``key`` and ``target``. Adds ``rate``, within 0 and
    ``max_copies``. Newton's steps are kept within the bounds found so far.
    """
    sized = groups.where("size > 0")
    words = F.col("n") * F.col("size")
    state = (sized.groupBy("key").agg(F.sum(words).alias("words"), (F.sum(words * F.col("size")) / F.sum(words)).alias("scale"))
             .join(targets, "key").select("key", "words", "scale", "target", F.lit(-1e9).alias("low"), F.lit(1e9).alias("high")))
    # Where every document is wanted as often as allowed, the answer is known.
    full = F.col("target") >= F.col("words") * (max_copies - tolerance)
    state = _written(state.withColumns({"multiplier": F.when(full, F.col("high")).otherwise(0.0), "done": full}), "balance")
    for _ in range(max_steps):
        x = F.col("size") / F.col("scale")
        rate = _rate(F.col("multiplier") * x, max_copies)
        sums = sized.join(state.where("not done"), "key").groupBy("key").agg(
            F.sum(words * rate).alias("taken"), F.sum(words * x * rate * (1 - rate / max_copies)).alias("slope"))
        over = F.col("taken") - F.col("target")
        low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - over / F.greatest("slope", F.lit(1e-300))
        # A step may at most go four times as far out, or else halfway to the known bound.
        reach = 4 * F.abs("multiplier") + 4
        step = F.greatest(-reach, F.least(reach, step))
        step = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        done = F.col("done") | (F.abs(over) <= tolerance * F.col("words")) | F.col("taken").isNull()
        state = _written(state.join(sums, "key", "left").select(
            "key", "words", "scale", "target", F.when(done, F.col("multiplier")).otherwise(step).alias("multiplier"),
            low.alias("low"), high.alias("high"), done.alias("done")), "balance")
        if state.where("not done").isEmpty():
            break
    return groups.join(state.select("key", "scale", "multiplier"), "key", "left").select(
        "key", "size", "n", F.coalesce(_rate(F.col("multiplier") * F.col("size") / F.col("scale"), max_copies), F.lit(1.0)).alias("rate"))


def _round(source: pd.DataFrame) -> pd.DataFrame:
    """How many of each size get one copy more than the whole part of their rate.

    Largest first; what rounding adds or leaves is carried on to smaller ones.
    """
    source = source.sort_values("size", ascending=False)
    whole = source["rate"].astype("int64")
    more, carry = [], 0.0
    for size, n, part in zip(source["size"].tolist(), source["n"].tolist(), (source["rate"] - whole).tolist()):
        carry += n * part * size
        more.append(min(n, max(0, math.floor(carry / size + 0.5))) if size else 0)
        carry -= more[-1] * size
    return pd.DataFrame({"key": source["key"], "size": source["size"], "whole": whole, "more": more})


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.0, max_copies: int = 2, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source", dealt_rows: int = 1_000_000) -> DataFrame:
    """How often to take each document so that its source meets its word target.

    See :func:`source_targets` for the targets. Returns, for every row of
    ``docs``: the id, ``size`` (its words), ``source_size``, ``target`` (those
    of its source) and ``copies``, 0 to ``max_copies``. Documents of one source
    and size are taken in the order of a hash of their ids, so reruns agree.
    Null texts have no words, rows without a source are one source, and
    documents without words are taken once. Other columns are not read.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long")
    sized = _written(docs.select(F.col(id_col).alias("id"), key.alias("key"), size.alias("size")), "sizes")
    groups = _written(sized.groupBy("key", "size").agg(F.count("*").alias("n")), "size-groups")
    source = F.when(F.col("key") != "", F.expr("substr(key, 2)"))
    totals = groups.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")).select(source.alias("source"), "source_size")
    targets = source_targets(totals, weights, share, max_copies).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")
    rounded = balance(groups, targets, max_copies).groupBy("key").applyInPandas(_round, "key string, size bigint, whole bigint, more bigint")
    # Rank the documents of each group by hash. Groups are dealt into parts, so
    # that one that holds much of the corpus is ranked in many tasks.
    parts = math.ceil((groups.agg(F.sum("n")).first()[0] or 1) / dealt_rows)
    order = F.xxhash64(F.col("id"))
    dealt = sized.withColumn("part", F.pmod(order, F.lit(parts)))
    cells = dealt.groupBy("key", "size", "part").count()
    before = F.sum("count").over(W.partitionBy("key", "size").orderBy("part")) - F.col("count")
    cells = cells.select("key", "size", "part", before.alias("before")).join(rounded, ["key", "size"]).join(targets, "key")
    rank = F.row_number().over(W.partitionBy("key", "size", "part").orderBy(order, "id"))
    copies = F.col("whole") + (F.col("before") + F.col("rank") <= F.col("more")).cast("int")
    return dealt.withColumn("rank", rank).join(cells, ["key", "size", "part"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"))
