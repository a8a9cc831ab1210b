"""A tamper-evident manifest of a dataset: Merkle trees with a proof for every row.

Rows are hashed and become the leaves of one tree for each group, in order of
their ids; the tops of these trees are the leaves of one more tree, whose top
stands for the whole table. A node has up to sixteen children.

Proofs are built by pointer jumping. Every node starts with a pointer to its
parent and the siblings it needs on the way there. In each round it looks up the
node it points to, takes over that node's pointer and appends its siblings, so
the distance doubles and a tree of height h takes log2(h) rounds. The leaves of
one run ride in the row of their parent, so the long leaf table is shuffled once.

Column expressions, joins and aggregates only; no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import LOWER, UPPER, read_table, stored

FAN = 16  # children of a node
PROOF = ("path", "subroot", "root")
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Column) -> Column:
    """SHA-256 in lower-case hex over an array of strings, end to end."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_hash(*fields: Column) -> Column:
    """Hash of a row: each value behind its length in bytes, a null as a dash."""
    texts = [f.cast("string") for f in fields]
    return digest(F.array(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                            for t in texts]))


def folded(leaf: Column, path: Column) -> Column:
    """The top that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, a leaf's place in its tree, and ``n``, the leaves of the tree.

    A tree may hold most of all rows, so its leaves are range-sorted over many
    tasks and numbered by task; only the counts of the tasks are summed up.
    """
    order = ["tree", "place", "hash"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("task", F.spark_partition_id())
                     .withColumn("number", F.monotonically_increasing_id()), "manifest-order")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("size"))
              .select("tree", "task", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                      F.sum("size").over(tree).alias("n")))
    return (ordered.join(starts, ["tree", "task"])
            .withColumn("at", F.col("number") - F.col("first") + F.col("before"))
            .drop("place", "task", "number", "first", "before"))


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Parents of all nodes in trees of several, each with its children in order."""
    members = F.array_sort(F.collect_list(F.struct("at", "hash", *carried)))
    return (nodes.groupBy("tree", F.floor(F.col("at") / FAN).alias("run"))
            .agg(members.alias("members"), F.first("n").alias("below"))
            .select("tree", F.col("run").alias("at"), F.ceil(F.col("below") / FAN).alias("n"), "members",
                    F.when(F.col("below") == 1, F.col("members")[0]["hash"])
                    .otherwise(digest(F.col("members.hash"))).alias("hash")))


def _siblings(i: Column) -> Column:
    """What stands left and right of child ``i`` among ``members``."""
    hashes = F.col("members.hash")
    return F.struct(F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"),
                    F.array_join(F.slice(hashes, i + 2, F.lit(FAN)), "").alias("right"))


def _pointers(runs: DataFrame, level: int) -> DataFrame:
    """Each child's pointer to its parent: where it is, its hash, and the siblings needed."""
    return (runs.select("tree", F.col("at").alias("up"), F.col("hash").alias("top"), "members",
                        F.posexplode("members").alias("i", "child"))
            .select("tree", F.lit(level).alias("level"), F.col("child.at").alias("at"),
                    F.lit(level + 1).alias("up_level"), "up", "top", F.array(_siblings(F.col("i"))).alias("path")))


def _jumped(pointers: DataFrame) -> DataFrame:
    """Every pointer doubled, but for those that are at the top already."""
    ahead = pointers.select("tree", F.col("level").alias("up_level"), F.col("at").alias("up"),
                            F.struct("up_level", "up", "top", "path").alias("next"))
    return (pointers.join(ahead, ["tree", "up_level", "up"], "left")
            .select("tree", "level", "at", F.coalesce("next.up_level", "up_level").alias("up_level"),
                    F.coalesce("next.up", "up").alias("up"), F.coalesce("next.top", "top").alias("top"),
                    F.when(F.col("next").isNull(), F.col("path")).otherwise(F.concat("path", "next.path")).alias("path")))


def _proven_runs(leaves: DataFrame) -> DataFrame:
    """Build all trees of ``leaves`` (tree, place, hash, row) and the proof of each run.

    Returns one row for each run of up to sixteen leaves: tree, members (at, hash
    and row of each leaf), path (siblings of the run's parent and of the nodes above
    it, each a left and a right part) and top, the hash of the tree.
    """
    runs = stored(_runs(_numbered(leaves), "row"), "manifest-runs")
    largest = runs.agg(F.max("n")).first()[0] or 0
    level, nodes, pointers = 1, runs.select("tree", "at", "n", "hash"), []
    while largest > 1:
        parents = stored(_runs(nodes.where("n > 1")), f"manifest-level-{level + 1}")
        pointers.append(_pointers(parents, level))
        nodes, level, largest = parents.select("tree", "at", "n", "hash"), level + 1, -(-largest // FAN)
    empty = F.array().cast("array<struct<left:string,right:string>>")
    if not pointers:
        return runs.select("tree", "members", empty.alias("path"), F.col("hash").alias("top"))
    reach, proofs = 1, reduce(DataFrame.unionByName, pointers)
    while reach < len(pointers):
        reach, proofs = 2 * reach, stored(_jumped(proofs), "manifest-pointers")
    return (runs.join(proofs.where("level = 1").select("tree", "at", "top", "path"), ["tree", "at"], "left")
            .select("tree", "members", F.coalesce("path", empty).alias("path"), F.coalesce("top", "hash").alias("top")))


def _leaves(runs: DataFrame) -> DataFrame:
    """One row for each leaf, with its own siblings ahead of the run's path."""
    hashed = (F.size("members") > 1) | (F.size("path") > 0)  # a lone leaf is the top of its tree
    own = F.when(hashed, F.array(_siblings(F.col("i")))).otherwise(F.array().cast(runs.schema["path"].dataType))
    return (runs.select("*", F.posexplode("members").alias("i", "leaf"))
            .withColumn("path", F.concat(own, "path")).drop("members", "i"))


def manifest(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Proofs for rows that have a ``hash``, under one root for all.

    Every group is a tree whose leaves ascend by ``order``, then hash, nulls
    first. Groups follow each other bytewise, the null group first. All columns
    stay, but for those that get replaced: ``path`` holds the siblings up to the root,
    ``subroot`` the top of the row's group, ``root`` that of all. Equal rows are leaves of their own. An
    empty table gives no rows.
    """
    # null sorts before any name, the empty one included
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.struct(*order).alias("place"), "hash",
                                F.struct(*[c for c in rows.columns if c not in PROOF]).alias("row")), "manifest-leaves")
    runs = stored(_proven_runs(leaves), "manifest-groups")
    tops = (runs.groupBy("tree").agg(F.first("top").alias("hash"))
            .select(F.lit("").alias("tree"), F.struct("tree").alias("place"), "hash", F.struct("tree").alias("row")))
    groups = _leaves(_proven_runs(tops)).select("leaf.row.tree", F.col("top").alias("root"), F.col("path").alias("rest"))
    return (_leaves(runs.join(groups, "tree")).withColumn("path", F.concat("path", "rest"))
            .select("leaf.row.*", "path", F.col("top").alias("subroot"), "root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, and show that a changed one no longer leads to the root.

    One document in five, by the checksum of its id, is presented with its text in
    lower case; ``verified`` tells whether what was presented leads to the root.
    """
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in FIELDS]
    changed = row_hash(*fields[:-1], F.translate("text", UPPER, LOWER))
    hashed = docs.select("doc_id", "source", row_hash(*fields).alias("hash"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).alias("changed"))
    proven = manifest(hashed, "source", ["doc_id"])
    siblings = digest(F.transform("path", lambda step: F.concat(step["left"], step["right"])))
    return (proven.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", siblings.alias("proof_sha256"),
                          folded(F.coalesce("changed", "hash"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
