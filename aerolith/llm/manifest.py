"""A Merkle tree over a table, and the check of single rows against its root.

Each row is a leaf, named by the digest of its values. Leaves of a group stand
in the order of their ids; every three neighbours are hashed into a node, level
by level, until one is left. The groups' last nodes go on in the same way, up to
one root. Every node is stored as a row with a link to the node above it and
with the digests below it. To check a row, a recursive query climbs those links
from its leaf: at each node it notes the neighbours' digests and hashes them
with what it carries. What arrives at the top equals the root only if the row is
unchanged.

Low levels are joined by a shuffle; each of their nodes serves a few leaves. All
leaves pass the high levels, which have few nodes, so these are broadcast. On
the way through them, leaves that came in at the same place have the same
neighbours, so only one of them notes these for all.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.ranks import placed_rows
from aerolith.operators.broadcast import bounded_broadcast
from aerolith.workspace import job_dir

_SPAN = 27    # nodes below a stored one: three at each of three levels
_HIGH = 1_000  # stored nodes of the high levels together, at most
_ABOVE = -1   # number of the tree over all groups
_NODES = "tree bigint, place bigint, width bigint, runs array<string>, digest string, level int"

# Digests are 64 characters, those of a run 192. A leaf whose neighbours are null notes none.
_CLIMB = """
    WITH RECURSIVE climb MAX RECURSION LEVEL 1000 AS (
        SELECT leaf_row, up, spot, folded, neighbours FROM {climbers}
        UNION ALL
        SELECT leaf_row, up, next_spot, carried.folded, carried.neighbours FROM (
            SELECT leaf_row, next.up, next.spot AS next_spot,
                   aggregate(runs, struct(climb.spot, folded, neighbours), (at, digests) -> struct(
                       int(at.spot div 3) AS spot,
                       unhex(sha2(concat(substring(digests, 192 * (at.spot div 3) + 1, 64 * (at.spot % 3)), lower(hex(at.folded)),
                                         substring(digests, 64 * at.spot + 65, 64 * (2 - at.spot % 3))), 256)) AS folded,
                       concat(at.neighbours, unhex(substring(digests, 192 * (at.spot div 3) + 1, 64 * (at.spot % 3))),
                              unhex(substring(digests, 64 * at.spot + 65, 64 * (2 - at.spot % 3)))) AS neighbours)) AS carried
            FROM climb JOIN {nodes} next ON climb.up = next.node)
    )
    SELECT * FROM climb WHERE up IS NULL OR up.level >= {end}"""


class Manifest(NamedTuple):
    """A stored tree: ``leaves`` are the rows with their links, ``nodes`` what lies above them."""

    leaves: DataFrame
    nodes: DataFrame
    high: int  # the lowest of the high levels
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hashed(digests: Column) -> Column:
    """Digests of every three neighbours, all in one text like those they are made from."""
    return F.array_join(F.transform(F.sequence(F.lit(0), F.call_function("div", F.length(digests) - 1, F.lit(192)).cast("int")),
                                    lambda i: F.sha2(F.substring(digests, i * 192 + 1, F.lit(192)), 256)), "")


def _add_levels(lowest: DataFrame, widest: int, path: str, level: int) -> int:
    """Store the nodes above ``lowest``, of which a tree has up to ``widest``; returns the next free level."""
    while widest > 1:
        widest = -(-widest // _SPAN)
        below = (lowest.where("width > 1").groupBy("tree", F.expr(f"place div {_SPAN}").alias("place"))
                 .agg(F.first("width").alias("width"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
                 .withColumn("first", F.array_join("run.digest", "")).withColumn("second", _hashed(F.col("first")))
                 .withColumn("third", _hashed(F.col("second"))).withColumn("last", _hashed(F.col("third"))))
        levels = F.when(F.col("width") > 9, 3).when(F.col("width") > 3, 2).otherwise(1)
        (below.select("tree", "place", F.expr(f"(width + {_SPAN - 1}) div {_SPAN}").alias("width"), F.slice(F.array("first", "second", "third"), F.lit(1), levels).alias("runs"),
                      F.element_at(F.array("second", "third", "last"), levels).alias("digest"))
         .write.parquet(f"{path}/level={level}"))
        lowest = lowest.sparkSession.read.parquet(f"{path}/level={level}")
        level += 1
    return level


def _linked(rows: DataFrame, first_above: int) -> DataFrame:
    """Rows with ``up``, the key of the node above, null for the root, and ``spot``, the place among its neighbours there."""
    def key(tree: str, level: Column | str, place: str) -> Column:
        return F.struct(F.expr(tree).cast("bigint").alias("tree"), F.expr(level).cast("int").alias("level"), F.expr(place).cast("bigint").alias("place"))

    up = (F.when(F.col("width") > 1, key("tree", "level + 1", f"place div {_SPAN}"))
          .when((F.col("tree") != _ABOVE) & F.col("joined"), key(str(_ABOVE), str(first_above), f"tree div {_SPAN}")))
    spot = F.when(F.col("width") > 1, F.col("place") % _SPAN).otherwise(F.col("tree") % _SPAN)
    return rows.withColumns({"up": up, "spot": spot.cast("int"), "node": key("tree", "level", "place")})


def build_manifest(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", digest_col: str = "leaf") -> Manifest:
    """The tree over all rows, which ``digest_col`` names by their digests.

    Groups are ordered by their UTF-8 bytes, null first, and rows by id, null
    first, then by digest. An empty table has no nodes and no root. Columns of
    ``rows`` stay as they are, next to ``subroot``, the digest of the group.
    """
    spark = rows.sparkSession
    path = job_dir(spark, "manifest", fresh=True)
    data = rows.select(F.struct("*").alias("data"), F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"))
    placed = placed_rows(data, ["group"], ["id", "digest"]).withColumnRenamed("among", "width")
    placed.write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    groups = placed_rows(placed.groupBy("group").agg(F.count("*").alias("n")), [], ["group"])
    groups.select(F.col("group").alias("name"), "n", F.col("place").alias("tree")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    widest, n_groups = groups.agg(F.max("n"), F.count("*")).first()
    (placed.join(bounded_broadcast(groups), F.col("group").eqNullSafe(F.col("name")))
     .select("data", "digest", "tree", "place", "width", F.lit(0).alias("level"), F.monotonically_increasing_id().alias("leaf_row"))
     .write.parquet(f"{path}/leaves"))
    leaves = spark.read.parquet(f"{path}/leaves")
    leaves.select("tree", "place", "width", F.array(F.lit("")).alias("runs"), "digest").limit(0).write.parquet(f"{path}/nodes/level=0")
    first_above = _add_levels(leaves, widest or 0, f"{path}/nodes", 1)

    columns = ["tree", "width", "digest"]
    tops = leaves.select(columns).unionByName(spark.read.schema(_NODES).parquet(f"{path}/nodes").select(columns)).where("width = 1")
    tops.select("tree", F.col("digest").alias("subroot")).write.parquet(f"{path}/tops")
    tops = spark.read.parquet(f"{path}/tops")
    lowest = tops.select(F.lit(_ABOVE).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).alias("width"), F.col("subroot").alias("digest"))
    _add_levels(lowest, n_groups, f"{path}/nodes", first_above)
    nodes = spark.read.schema(_NODES).parquet(f"{path}/nodes")
    high, n_high = 0, 0
    for level, n in sorted(nodes.groupBy("level").count().collect(), reverse=True):  # one row for each level
        n_high += n
        if n_high > _HIGH:
            high = level + 1
            break
    root = (nodes.where((F.col("tree") == _ABOVE) & (F.col("width") == 1)).select("digest") if n_groups > 1 else tops.select("subroot")).first()
    joined = F.lit(n_groups > 1)
    nodes = _linked(nodes.withColumn("joined", joined), first_above).select("node", "up", "spot", "runs")
    leaves = _linked(leaves.withColumn("joined", joined), first_above).join(bounded_broadcast(tops.select(F.col("tree").alias("of"), "subroot")), F.col("tree") == F.col("of"))
    return Manifest(leaves.select("data", "leaf_row", "up", "spot", "subroot"), nodes, high, root and root[0])


def check_rows(manifest: Manifest, found_col: str) -> DataFrame:
    """Every row with what its digest in ``found_col``, taken anew, leads to at the top.

    Returns the rows' columns, ``subroot``, ``root``, ``proof`` (the digests of
    all neighbours on the way up, 32 bytes each), ``folded_root`` and
    ``verified``, true if that is the root.
    """
    spark = manifest.nodes.sparkSession
    path = job_dir(spark, "manifest-check", fresh=True)
    low = F.col("node.level") < manifest.high
    nothing = F.unhex(F.lit(""))

    def climb(climbers: DataFrame, nodes: DataFrame, end: int, name: str) -> DataFrame:
        spark.sql(_CLIMB, climbers=climbers, nodes=nodes, end=end).write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    limit = "spark.sql.cteRecursionRowLimit"  # counts the rows of all levels
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        leaves = manifest.leaves.select("leaf_row", "up", "spot", F.unhex(f"data.{found_col}").alias("folded"), nothing.alias("neighbours"))
        halfway = climb(leaves, manifest.nodes.where(low), manifest.high, "low")
        # A few leaves for each high node, whose number is bounded.
        guides = halfway.groupBy("up", "spot").agg(F.min("leaf_row").alias("guide"))
        notes = F.when(F.col("guide").isNotNull(), nothing)
        climbers = halfway.join(F.broadcast(guides.select("guide")), F.col("leaf_row") == F.col("guide"), "left").select("leaf_row", "up", "spot", "folded", notes.alias("neighbours"))
        arrived = climb(climbers, F.broadcast(manifest.nodes.where(~low)), 1 << 30, "high")
    finally:
        spark.conf.set(limit, before)
    rest = (guides.join(arrived.where("neighbours is not null").select("leaf_row", F.col("neighbours").alias("rest")), F.col("leaf_row") == F.col("guide"))
            .select(F.struct("up", "spot").alias("entry"), "rest"))
    root = F.lit(manifest.root)
    folded = F.lower(F.hex("folded"))
    return (manifest.leaves.select("data", "subroot", "leaf_row")
            .join(halfway.select("leaf_row", "up", "spot", "neighbours"), "leaf_row").join(arrived.select("leaf_row", "folded"), "leaf_row")
            .join(F.broadcast(rest), F.struct("up", "spot").eqNullSafe(F.col("entry")))
            .select("data.*", "subroot", root.alias("root"), F.concat("neighbours", "rest").alias("proof"), folded.alias("folded_root"), (folded == root).alias("verified")))
