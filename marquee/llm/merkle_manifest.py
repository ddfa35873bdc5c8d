"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row becomes a leaf. Leaves of one group (a source, say) form a tree in
which up to three neighbours become one node, and the groups' top nodes form
another tree under the dataset's root. Whoever keeps the root can check any row
without the others: its digest is hashed with its siblings level by level up to
the root. A recursive query collects the siblings above each node row once, for all
rows below it.

A stored node row spans ``LEVELS`` levels at once: it holds the node's siblings up
to the ancestor that many levels higher, and a link to that ancestor's own row.
So a tree of a billion leaves takes a handful of steps, and all rows above the
leaves together are about a hundredth of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.staging import staged

#: Neighbours that become one node.
ARITY = 3
#: Levels that a node row spans.
LEVELS = 4
SPAN = ARITY ** LEVELS
#: The number of the tree above the groups' trees.
TOP = -1


def row_digest(*columns: str | F.Column) -> F.Column:
    """SHA-256 over the values in turn: ``-`` for null, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their place ``pos`` in their group and the group's ``size``, both counted over all tasks.

    Rows are sorted over the cluster once; each task then needs only how many
    rows of a group the tasks before it hold. Null is a group like any other.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    keys = [group, *order, "_row"]
    rows = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
                  .withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "sorted-rows")
    counts = rows.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    of_group = Window.partitionBy("_group")
    before = F.sum("_n").over(of_group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumns({"_before": F.coalesce(before, F.lit(0)), "size": F.sum("_n").over(of_group)})
    same = (F.col("_task") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return (rows.join(counts, same).withColumn("pos", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_task", "_at", "_group", "_of", "_n", "_first", "_before"))


def _parents(nodes: F.Column) -> F.Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(nodes, k * ARITY + 1, ARITY), ""), 256))


def _joined(nodes: F.Column, start: F.Column, length: F.Column) -> F.Column:
    return F.unhex(F.array_join(F.slice(nodes, start, length), ""))


def _blocks(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Blocks of ``SPAN`` neighbours: their rows with all siblings up to the block's top, and the top's digest."""
    # How many levels are left; a block at the end of a climb spans just those.
    left = F.size(F.filter(F.array(*[F.lit(ARITY ** k) for k in range(LEVELS)]), lambda p: p < F.col("size")))
    blocks = nodes.groupBy("tree", F.floor(F.col("pos") / SPAN).alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("pos", "digest", *carried))).alias("rows"))
    blocks = blocks.withColumns({"left": left, "level0": F.col("rows.digest")})
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))

    def siblings(number: F.Column, k: int) -> F.Column:
        at = F.floor(number / ARITY ** k).cast("int")
        within = at % ARITY
        return F.struct(_joined(F.col(f"level{k}"), at - within + 1, within).alias("before"),
                        _joined(F.col(f"level{k}"), at + 2, ARITY - 1 - within).alias("after"))

    # ``size`` is the same in a whole tree, so a tree's last block spans as many levels as the others.
    rows = F.transform("rows", lambda r, i: F.struct(
        r["pos"].alias("pos"), *[r[c].alias(c) for c in carried],
        F.slice(F.array(*[siblings(i, k) for k in range(LEVELS)]), F.lit(1), F.col("left")).alias("steps")))
    top = F.element_at(F.array(*[F.col(f"level{k}")[0] for k in range(LEVELS + 1)]), F.col("left") + 1)
    return blocks.select("tree", "block", F.ceil(F.col("size") / SPAN).alias("size"), top.alias("digest"), rows.alias("rows"))


def _grow(nodes: DataFrame, carried: list[str], path: str, tops: str) -> None:
    """Write all node rows of some trees under ``path``, by height, and each tree's top digest under ``tops``."""
    spark, height = nodes.sparkSession, 0
    while True:
        blocks = staged(_blocks(nodes, carried if height == 0 else []), "blocks")
        # The row of a tree's top block has no ancestor in its tree.
        up = F.when(F.col("size") > 1, F.col("block"))
        blocks.select("tree", up.alias("up_pos"), F.inline("rows")).write.parquet(f"{path}/height={height}")
        ends = blocks.select("tree", F.col("block").alias("pos"), "size", "digest")
        ends.where("size = 1").select("tree", "digest").write.mode("append").parquet(tops)
        nodes = ends.where("size > 1")
        if nodes.isEmpty():
            return
        height += 1


def write_manifest(rows: DataFrame, path: str, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf",
                   found_col: str | None = None) -> None:
    """Build the trees over ``rows`` and write them to the new folder ``path``.

    ``leaf_col`` holds each row's digest (see ``row_digest``); within a group,
    leaves ascend by id, and by digest where ids repeat. Groups ascend in byte
    order. Null is the first group, and the first id. ``found_col`` names a
    digest to check against the leaf later, that of the row as a copy of the
    dataset has it; without it the leaf itself is checked. An empty table
    gives an empty manifest. Other columns are ignored.
    """
    spark = rows.sparkSession
    leaves = staged(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                                F.unhex(found_col or leaf_col).alias("found")), "leaves")
    groups = numbered(leaves.groupBy("group").agg(F.lit(0).alias("all")), "all", "group").select(
        F.col("group").alias("_name"), F.col("pos").alias("tree"))
    leaves = numbered(leaves, "group", "id", "digest")
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("_name"))).drop("_name", "group")
    _grow(leaves.withColumn("leaf", F.unhex("digest")), ["id", "leaf", "found"], f"{path}/groups", f"{path}/group-tops")
    tops = spark.read.parquet(f"{path}/group-tops")
    count = tops.count()
    top = tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(count).cast("long").alias("size"), "digest")
    _grow(top, [], f"{path}/top", f"{path}/root")


#: Node rows with all siblings from there to the root, found from the root down.
PATHS = """
WITH RECURSIVE paths (tree, height, pos, steps) AS (
  SELECT tree, height, pos, steps FROM {nodes} WHERE up_tree IS NULL
  UNION ALL
  SELECT n.tree, n.height, n.pos, concat(n.steps, p.steps)
  FROM paths p JOIN {nodes} n ON p.tree = n.up_tree AND p.height = n.up_height AND p.pos = n.up_pos
)
SELECT * FROM paths LIMIT ALL
"""


def _text(digest: str | F.Column) -> F.Column:
    return F.lower(F.hex(digest))


def verify(spark: SparkSession, path: str) -> DataFrame:
    """Climb from every row's found digest to the root.

    Returns id, leaf, subroot (the top of the row's group), root, proof_sha256
    (over all siblings on the way), folded_root (where the climb ends) and
    verified: whether that is the root. Digests are lowercase hex.
    """
    # A group's top goes on in the tree above, where its place is the group's number.
    in_tree = F.col("up_pos").isNotNull()
    up = {"up_tree": F.when(in_tree, F.col("tree")).otherwise(F.lit(TOP)), "up_height": F.when(in_tree, F.col("height") + 1).otherwise(0),
          "up_pos": F.when(in_tree, F.col("up_pos")).otherwise(F.col("tree"))}
    groups = spark.read.parquet(f"{path}/groups").withColumns(up)
    top = spark.read.parquet(f"{path}/top").withColumns({"up_tree": F.when(in_tree, F.col("tree")), "up_height": F.col("height") + 1})
    link = ["tree", "height", "pos", "up_tree", "up_height", "up_pos", "steps"]
    nodes = groups.where("height > 0").select(link).unionByName(top.select(link))
    above = spark.sql(PATHS, nodes=nodes).select(*[F.col(c).alias(f"up_{c}") for c in ("tree", "height", "pos")], F.col("steps").alias("above"))
    leaves = groups.where("height = 0").select("id", "leaf", "found", F.col("tree").alias("home"), "up_tree", "up_height", "up_pos", "steps")
    climbed = leaves.join(above, ["up_tree", "up_height", "up_pos"]).withColumn("steps", F.concat("steps", "above"))
    roots = spark.read.parquet(f"{path}/root").select(F.col("digest").alias("root"))
    tops = spark.read.parquet(f"{path}/group-tops").select(F.col("tree").alias("home"), F.col("digest").alias("subroot"))

    folded = F.aggregate("steps", _text("found"), lambda d, step: F.sha2(F.concat(_text(step["before"]), d, _text(step["after"])), 256))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(_text(step["before"]), _text(step["after"]))), "")
    found = climbed.join(tops, "home").withColumns({"root": roots.scalar(), "folded_root": folded})
    return found.select("id", _text("leaf").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
