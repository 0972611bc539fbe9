"""Iterative graph walks over edge DataFrames.

All walks are level-synchronous joins between a frontier and the edge list,
repeated until nothing new appears. Each level is written as parquet under
the session's checkpoint folder and read back, which cuts the lineage (a lost executor
recomputes one level, not the whole walk) and keeps plans small. The Spark driver
only sees one boolean or count per level.

Edges are ``(src, dst)`` with ``BIGINT`` node ids and no repeats.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilens.config import materialize, scratch_path


def _materialize(df: DataFrame) -> DataFrame:
    return materialize(df, "graph")


class _LevelStore:
    """Levels of a walk as partitions ``<level_col>=<n>`` of one parquet folder."""

    def __init__(self, spark: SparkSession, label: str, level_col: str, columns: list[tuple[str, str]]):
        self.spark = spark
        self.path = scratch_path(spark, label)
        self.level_col = level_col
        self.columns = [c for c, _ in columns]
        self.row_schema = ", ".join(f"{c} {t}" for c, t in columns)
        self.schema = f"{self.row_schema}, {level_col} int"

    def add(self, level: int, rows: DataFrame) -> DataFrame:
        """Write one level and return it read back (without the level column)."""
        target = posixpath.join(self.path, f"{self.level_col}={level}")
        rows.select(*self.columns).write.parquet(target)
        return self.spark.read.schema(self.row_schema).parquet(target)

    def known(self) -> DataFrame:
        """All levels written so far, with the level column."""
        return self.spark.read.schema(self.schema).parquet(self.path)


def transitive_closure(edges: DataFrame, max_levels: int | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Every pair ``(src, dst)`` joined by a path of one or more edges, with the shortest ``distance``.

    Semi-naive breadth-first search: the pairs first found at level d are
    extended by one edge; those not yet known have shortest distance d + 1.
    Levels are stored as partitions ``distance=d`` of one folder, so the pairs
    known so far are a single scan however many levels there are.
    ``max_levels`` bounds the number of levels only when given; by default the
    walk runs until the closure is complete. ``starts(src)`` limits the walk to
    paths from those nodes.
    """
    step = _materialize(edges.select(F.col("src").alias("mid"), F.col("dst").alias("next")))
    walk = _LevelStore(edges.sparkSession, "closure", "distance", [("src", "bigint"), ("dst", "bigint")])
    first = edges if starts is None else edges.join(starts, "src", "left_semi")
    frontier = walk.add(1, first.select("src", "dst"))
    level = 1
    while max_levels is None or level < max_levels:
        extended = (
            frontier.join(step, frontier["dst"] == step["mid"])
            .select("src", F.col("next").alias("dst"))
            .distinct()
        )
        new = walk.add(level + 1, extended.join(walk.known().select("src", "dst"), ["src", "dst"], "left_anti"))
        if new.isEmpty():
            break
        frontier = new
        level += 1
    return walk.known()


def distance_to_sources(nodes: DataFrame, edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest edges from each node to any node of ``sources`` (following ``src -> dst``).

    Multi-source breadth-first search backwards from the sources. Returns
    ``(node, distance)`` for every node of ``nodes``; unreachable nodes get NULL.
    """
    back = _materialize(edges.select(F.col("dst").alias("node"), F.col("src").alias("prev")))
    walk = _LevelStore(edges.sparkSession, "distance", "distance", [("node", "bigint")])
    frontier = walk.add(0, sources.select("node").distinct())
    level = 0
    while True:
        candidates = frontier.join(back, "node").select(F.col("prev").alias("node")).distinct()
        new = walk.add(level + 1, candidates.join(walk.known().select("node"), "node", "left_anti"))
        if new.isEmpty():
            break
        frontier = new
        level += 1
    return nodes.select("node").join(walk.known(), "node", "left")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    Each round a node moves to its smallest neighbour, if that is smaller, and on
    to the place that one moves to. Edges follow their ends, and those whose ends
    meet are dropped, so every round works on far fewer edges than the one before
    and a node with most of the edges soon has none. Returns ``(node, component)``.
    """

    def between(a: str, b: str) -> tuple[Column, Column]:
        return F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")

    left = _materialize(edges.where("src <> dst").select(*between("src", "dst")).distinct())
    labels = nodes.select("node", F.col("node").alias("component"))
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        step = _materialize(
            both.groupBy(F.col("src").alias("from")).agg(F.min("dst").alias("next")).select("from", F.least("from", "next").alias("to"))
        )
        onward = step.select(F.col("from").alias("to"), F.col("to").alias("end"))
        moves = _materialize(step.join(onward, "to").select("from", F.col("end").alias("to")))
        src = moves.select(F.col("from").alias("src"), F.col("to").alias("a"))
        dst = moves.select(F.col("from").alias("dst"), F.col("to").alias("b"))
        left = _materialize(left.join(src, "src").join(dst, "dst").where("a <> b").select(*between("a", "b")).distinct())
        labels = _materialize(
            labels.join(moves, F.col("component") == F.col("from"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        )
    return labels


def _forward_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, color)``: the smallest node id from which each node can be reached (itself included).

    Min-label propagation along ``src -> dst`` with shortcutting: the color of a
    node's color also reaches the node, so a node may jump to it.
    """
    labels = _materialize(nodes.select("node", F.col("node").alias("color")))
    while True:
        offered = labels.join(edges, labels["node"] == edges["src"]).select(F.col("dst").alias("node"), "color")
        hop = labels.unionByName(offered).groupBy("node").agg(F.min("color").alias("color"))
        jump = hop.alias("h").join(
            hop.select(F.col("node").alias("via"), F.col("color").alias("via_color")),
            F.col("h.color") == F.col("via"),
            "left",
        )
        updated = _materialize(
            jump.select("node", F.least(F.col("color"), F.coalesce("via_color", F.col("color"))).alias("color"))
        )
        moved = updated.join(labels.withColumnRenamed("color", "old"), "node").where(F.col("color") < F.col("old"))
        if moved.isEmpty():
            return updated
        labels = updated


def _cycle_core(edges: DataFrame) -> DataFrame:
    """Edges that survive repeatedly dropping nodes without in- or out-edges."""
    current = _materialize(edges)
    size = current.count()
    while size:
        has_out = current.select(F.col("src").alias("n")).distinct()
        has_in = current.select(F.col("dst").alias("n")).distinct()
        keep = has_out.join(has_in, "n", "left_semi")
        trimmed = _materialize(
            current.join(keep.withColumnRenamed("n", "src"), "src", "left_semi")
            .join(keep.withColumnRenamed("n", "dst"), "dst", "left_semi")
            .select("src", "dst")
        )
        trimmed_size = trimmed.count()
        if trimmed_size == size:
            return trimmed
        current, size = trimmed, trimmed_size
    return current


def strongly_connected_groups(edges: DataFrame) -> DataFrame:
    """Strongly connected groups by forward/backward colouring (Orzan 2004).

    Each round first peels off nodes that no cycle passes through: those that
    lose all in- or all out-edges, again and again. It then colours every
    remaining node with the smallest id that reaches it; a node whose colour is itself is a root, and the root's group is the
    nodes of its colour that reach it back, found by a backward walk inside
    the colour. Found groups are removed, as are edges between colours (no
    group spans two colours), and the rest repeats. Every step is a join over
    the remaining edges; nothing pairs nodes up. Returns
    ``(node, group_id, group_size)`` for every node on a cycle, with
    ``group_id`` the smallest member; nodes between two cycles may come as
    groups of one.
    """
    active = _cycle_core(edges.select("src", "dst").distinct())
    found = []
    while not active.isEmpty():
        nodes = active.select(F.col("src").alias("node")).unionByName(active.select(F.col("dst").alias("node"))).distinct()
        colors = _forward_min_labels(nodes, active)
        src_c = colors.select(F.col("node").alias("src"), F.col("color").alias("src_color"))
        dst_c = colors.select(F.col("node").alias("dst"), F.col("color").alias("dst_color"))
        inside = _materialize(
            active.join(src_c, "src").join(dst_c, "dst").where(F.col("src_color") == F.col("dst_color"))
            .select("src", "dst", F.col("src_color").alias("color"))
        )
        # Backward walk from each root along edges of its own colour.
        back = inside.select(F.col("dst").alias("node"), F.col("src").alias("prev"), "color")
        walk = _LevelStore(edges.sparkSession, "scc", "step", [("node", "bigint"), ("color", "bigint")])
        frontier = walk.add(0, colors.where(F.col("node") == F.col("color")))
        step = 0
        while True:
            reached = frontier.join(back, ["node", "color"]).select(F.col("prev").alias("node"), "color").distinct()
            new = walk.add(step + 1, reached.join(walk.known().select("node"), "node", "left_anti"))
            if new.isEmpty():
                break
            frontier = new
            step += 1
        groups = _materialize(walk.known().select("node", F.col("color").alias("group_id")))
        found.append(groups)
        done = groups.select("node")
        active = _cycle_core(
            inside.join(done.withColumnRenamed("node", "src"), "src", "left_anti")
            .join(done.withColumnRenamed("node", "dst"), "dst", "left_anti")
            .select("src", "dst")
        )
    if not found:
        schema = "node bigint, group_id bigint, group_size bigint"
        return edges.sparkSession.createDataFrame([], schema)
    members = found[0]
    for more in found[1:]:
        members = members.unionByName(more)
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("node", "group_id", "group_size")


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """``(node, rank)``: PageRank of every node; the ranks add up to 1.

    Each node starts with a weight of one and passes ``damping`` times what it
    gains on to its successors in equal parts, until no node gains more than
    ``tolerance``. The rank is a node's share of all weights: nodes without
    successors spread theirs evenly, which changes no share. What is still to
    come is then at most ``tolerance`` times a node's weight. Only nodes that
    gained in the last step are joined again, so a graph without cycles ends
    after its longest path.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    step = _materialize(
        edges.join(degree, "src").select(F.col("src").alias("node"), "dst", (F.lit(damping) / F.col("n")).alias("part"))
    )
    walk = _LevelStore(edges.sparkSession, "rank", "step", [("node", "bigint"), ("gain", "double")])
    gains = walk.add(0, nodes.select("node", F.lit(1.0).alias("gain")).distinct())
    level = 0
    while not gains.where(F.col("gain") > tolerance).isEmpty():
        level += 1
        passed = gains.join(step, "node").groupBy("dst").agg(F.sum(F.col("gain") * F.col("part")).alias("gain"))
        gains = walk.add(level, passed.withColumnRenamed("dst", "node"))
    weights = _materialize(walk.known().groupBy("node").agg(F.sum("gain").alias("weight")))
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("node", (F.col("weight") / F.lit(total)).alias("rank"))


def cycle_breaking_edges(edges: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` without which no cycle is left, none of them listed in vain.

    In every strongly connected group, all edges into one of its nodes, the
    root, are cut; what is left of the group falls into smaller groups, which
    are cut in the same way. A root other than the first has an edge from
    outside its group, so every node stays within reach of the roots above it
    and each cut edge alone would close a cycle again. Among these nodes the
    one with most edges from its group is taken, as that leaves the fewest
    cycles for the next round. Self-links are always cut.
    """
    cut = edges.where("src = dst").select("src", "dst").distinct()
    left = _materialize(edges.where("src <> dst").select("src", "dst").distinct())
    while True:
        groups = _materialize(strongly_connected_groups(left).where("group_size > 1").select("node", "group_id"))
        if groups.isEmpty():
            return cut
        placed = _materialize(
            left.join(groups.select(F.col("node").alias("dst"), F.col("group_id").alias("into")), "dst")
            .join(groups.select(F.col("node").alias("src"), F.col("group_id").alias("out_of")), "src", "left")
            .select("src", "dst", "into", F.coalesce(F.col("into") == F.col("out_of"), F.lit(False)).alias("inside"))
        )
        nodes = placed.groupBy("into", "dst").agg(F.bool_or(~F.col("inside")).alias("entry"), F.count_if("inside").alias("degree"))
        roots = _materialize(
            nodes.groupBy("into").agg(F.max_by("dst", F.struct("entry", "degree", -F.col("dst"))).alias("dst")).select("dst")
        )
        inside = placed.where("inside").select("src", "dst")
        cut = cut.unionByName(inside.join(roots, "dst", "left_semi").select("src", "dst"))
        left = _materialize(inside.join(roots, "dst", "left_anti").select("src", "dst"))
