"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.workspace import job_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two bigint columns, the ends of each edge; repeated edges,
    loops and nulls are allowed and change nothing. Returns ``node`` and
    ``root`` for every node other than the roots themselves; an empty table
    gives an empty one.

    Each round hangs every neighbour of a node on the smallest node of the
    neighbourhood, first the larger neighbours, then the smaller ones, which
    leaves one star per component after a few rounds. Rounds are written to
    the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = job_dir(spark, "components", fresh=True)
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    seen = None
    rounds = 0
    while True:
        stars.write.parquet(f"{folder}/{rounds}")
        stars = spark.read.parquet(f"{folder}/{rounds}")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        rounds += 1
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node <> root")
        stars = smaller.union(least).distinct()
