"""Merkle manifest of a table: one root for all rows, and a proof for each.

Rows are leaves.  Each group of rows has a tree in which every run of eight
nodes hashes to the node above, and the roots of the groups are the leaves
of a last tree.  A proof holds a row's siblings on each level, from which
the root can be computed again.

Proofs grow by pointer jumping: every node knows an ancestor and the
siblings on the way there.  Joined with what that ancestor knows, the way
doubles, until all nodes reach the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.jobs.common import store

#: Nodes that hash to one node above.
FAN = 8

# The tree over the groups' roots; names of groups are empty or begin with a dot.
_LAST = "all"


def row_digest(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; null is a dash."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[told(v) for v in values]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """Hash of all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``pos`` from 0 within its ``branch``, by ``order``, and the branch's number of rows ``n``.

    Rows are sorted over all tasks, so no branch has to fit into one.
    """
    order = ["branch", *order]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # These ids hold the partition in their upper bits and the row within it in the lower 33.
    placed = store(sorted_rows.withColumn("at", F.monotonically_increasing_id()), rows.sparkSession, "sorted_nodes")
    part = F.shiftright("at", 33).alias("part")
    counts = placed.groupBy("branch", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("branch").orderBy("part")
    offsets = counts.select("branch", "part", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
                            F.sum("rows").over(Window.partitionBy("branch")).alias("n"))
    # One row for each partition and for each branch that begins within one.
    return placed.withColumn("part", part).join(F.broadcast(offsets), ["branch", "part"]).withColumn(
        "pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _run() -> Column:
    return F.floor(F.col("pos") / FAN).cast("bigint")


def _above(nodes: Column, n: Column) -> Column:
    """The node above a run; a branch's only node stays as it is."""
    return F.when(n == 1, nodes[0]).otherwise(F.sha2(F.array_join(nodes, ""), 256))


def _step(nodes: Column, at: Column, n: Column) -> Column:
    """The way from one node of a run to the node above."""
    step = F.struct(F.array_join(F.slice(nodes, F.lit(1), at), "").alias("left"), F.array_join(F.slice(nodes, at + 2, F.lit(FAN)), "").alias("right"))
    return F.when(n == 1, F.array().cast("array<struct<left:string,right:string>>")).otherwise(F.array(step))


def _node(branch: Column, level: int, pos: Column) -> Column:
    return F.struct(branch.alias("branch"), F.lit(level).alias("level"), pos.cast("bigint").alias("pos"))


_LINK = "node struct<branch:string,level:int,pos:bigint>, up struct<branch:string,level:int,pos:bigint>, " \
        "path array<struct<left:string,right:string>>, subroot string, root string"


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Links from every node to the one above, and the last node of each branch.

    ``nodes`` has ``branch``, ``pos``, ``n`` and ``hash``.  Every level is an
    eighth of the one below.
    """
    spark, links, tops = nodes.sparkSession, [], []
    while True:
        tops.append(nodes.filter("n = 1").select("branch", F.lit(level).alias("level"), "hash"))
        most = nodes.agg(F.max("n")).first()[0]
        if most is None or most == 1:
            return links, tops
        kids = F.transform(F.sort_array(F.collect_list(F.struct("pos", "hash"))), lambda k: k["hash"])
        runs = store(nodes.filter("n > 1").groupBy("branch", _run().alias("run")).agg(kids.alias("nodes"), F.first("n").alias("n")), spark, "tree_level")
        links.append(runs.select("*", F.posexplode("nodes").alias("at", "hash")).select(
            _node(F.col("branch"), level, F.col("run") * FAN + F.col("at")).alias("node"),
            _node(F.col("branch"), level + 1, F.col("run")).alias("up"), _step(F.col("nodes"), F.col("at"), F.col("n")).alias("path")))
        nodes = runs.select("branch", F.col("run").alias("pos"), F.ceil(F.col("n") / FAN).alias("n"), _above(F.col("nodes"), F.col("n")).alias("hash"))
        level += 1


def _union(parts: list[DataFrame], columns: str) -> DataFrame:
    out = parts[0].sparkSession.createDataFrame([], columns)
    for part in parts:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _jump(paths: DataFrame) -> DataFrame:
    """Double every node's way until it ends at the root."""
    while not paths.filter("up is not null").isEmpty():
        onward = paths.select(F.col("node").alias("there"), F.col("up").alias("next"), F.col("path").alias("rest"),
                              F.col("subroot").alias("its_subroot"), F.col("root").alias("its_root"))
        moved = paths.filter("up is not null").join(onward, F.col("up") == F.col("there")).select(
            "node", F.col("next").alias("up"), F.concat("path", "rest").alias("path"),
            F.coalesce("subroot", "its_subroot").alias("subroot"), F.coalesce("root", "its_root").alias("root"))
        paths = store(paths.filter("up is null").unionByName(moved), paths.sparkSession, "tree_paths")
    return paths


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with its group's root ``subroot``, the ``root`` of all, and its ``path`` there.

    ``leaf`` names the column of row digests.  Leaves of one ``group`` (null
    is one too) stand in the order of ``order``, equal ones by their digest,
    and groups by name, null first.  A path is an array of steps, each with
    the siblings ``left`` and ``right`` joined together; see ``fold``.
    Rows that repeat each other are leaves of their own, and an empty table
    has no proofs.
    """
    # Sorting reads its input twice, so rows are not hashed within it.
    leaves = store(leaves, leaves.sparkSession, "leaves")
    branch = F.coalesce(F.concat(F.lit("."), F.col(group).cast("string")), F.lit(""))
    given = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("given")
    rows = numbered(leaves.select(branch.alias("branch"), F.col(order).alias("place"), F.col(leaf).alias("hash"), given), ["place", "hash"])
    runs = store(rows.groupBy("branch", _run().alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "hash", "given")), lambda a, b: (a["pos"] - b["pos"]).cast("int")).alias("leaves"),
        F.first("n").alias("n")), leaves.sparkSession, "tree_leaves").withColumn("nodes", F.col("leaves.hash"))

    first = runs.select("branch", F.col("run").alias("pos"), F.ceil(F.col("n") / FAN).alias("n"), _above(F.col("nodes"), F.col("n")).alias("hash"))
    links, tops = _climb(first, 1)
    subroots = numbered(_union(tops, "branch string, level int, hash string").select(
        F.lit(_LAST).alias("branch"), F.struct("branch", "level").alias("of"), "hash"), ["of"])
    no_steps = F.array().cast("array<struct<left:string,right:string>>").alias("path")
    links.append(subroots.select(_node(F.col("of.branch"), 0, F.lit(0)).withField("level", F.col("of.level")).alias("node"),
                                 _node(F.col("branch"), 0, F.col("pos")).alias("up"), no_steps, F.col("hash").alias("subroot")))
    upper, last = _climb(subroots.select("branch", "pos", "n", "hash"), 0)
    root = [top.select(_node(F.col("branch"), 0, F.lit(0)).withField("level", F.col("level")).alias("node"), no_steps, F.col("hash").alias("root"))
            for top in last]
    paths = _jump(store(_union([*links, *upper, *root], _LINK), leaves.sparkSession, "tree_links"))

    known = paths.filter(f"node.level = 1 and node.branch != '{_LAST}'").select(
        F.col("node.branch").alias("branch"), F.col("node.pos").alias("run"), "path", "subroot", "root")
    each = runs.join(known, ["branch", "run"]).select("*", F.posexplode("leaves").alias("at", "one"))
    return each.select("one.given.*", F.struct("subroot", "root", F.concat(_step(F.col("nodes"), F.col("at"), F.col("n")), "path").alias("path")).alias("proof")
                       ).select(*[F.col(f"`{c}`") for c in leaves.columns], "proof.*")
