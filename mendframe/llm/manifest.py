"""A Merkle manifest of a document table: one root digest vouches for every document.

Documents are the leaves. Those of one source, by ``doc_id``, form a tree: every 16 neighbouring
nodes become the digest of their digests, level by level, until one is left. The sources' digests,
by name, form one more tree, whose top is the root. Whoever holds the root can check a document
received from elsewhere with the digests that stand beside its path, and needs no other document.

The tree is kept as content-addressed records, from a digest to those of its children. Proofs come
from a descent: from the root, each rank digit selects a child, the others are collected, and the
path's segments are reversed at the end, since a proof runs from the leaf up. Requests for
neighbouring leaves share their way down, one row per node, so that no record is asked for by
more than one row for each place it holds.

Leaves are numbered by range partitioning and a count per partition, so a source that holds most
documents is numbered and grouped by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendframe.sources.sinks import materialize

FAN_OUT = 16
DIGEST_CHARS = 64
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH_TYPE = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' text, one after the other, as lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(fields: tuple[Column, ...]) -> Column:
    """A document's digest: each field as byte count, colon and text, or ``-`` for a null, so that no two documents read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def number_leaves(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's place in its ``tree`` by ``order``, from 0, and the tree's ``size``."""
    marked = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("id", F.monotonically_increasing_id())
    # Stored, so that a lost task finds the same partitions again.
    stored = materialize(marked).withColumn("part", F.shiftrightunsigned("id", 33))
    blocks = stored.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("id").alias("first"))
    tree = Window.partitionBy("tree")
    shift = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    starts = blocks.select("tree", "part", shift.alias("shift"), F.sum("rows").over(tree).alias("size"))
    return stored.join(starts, ["tree", "part"]).withColumn("place", F.col("id") + F.col("shift")).drop("id", "part", "shift")


@dataclass
class Forest:
    """``levels[k]`` holds the nodes above level ``k``: ``tree``, ``place``, ``size`` (nodes beside it, itself included),
    ``digest``, ``children`` (their digests as one text) and, of the first level, ``leaves``. ``tops`` holds each tree's last node and its level."""

    levels: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame, *payload: str) -> Forest:
    """The trees over numbered leaves; ``payload`` names columns to keep with the leaves."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels = leaves, []
    while largest > 1:
        members = F.sort_array(F.collect_list(F.struct("place", "digest", *(payload if not levels else ()))))
        above = F.floor(F.col("place") / FAN_OUT)
        grouped = nodes.where("size > 1").groupBy("tree", above.alias("place")).agg(F.max("size").alias("size"), members.alias("leaves"))
        children = grouped.withColumn("children", F.array_join("leaves.digest", ""))
        nodes = children.withColumn("digest", digest(F.col("children"))).withColumn("size", F.ceil(F.col("size") / FAN_OUT))
        nodes = materialize(nodes if not levels else nodes.drop("leaves"))
        levels.append(nodes)
        largest = -(-largest // FAN_OUT)
    tops = [level.where("size = 1").select("tree", F.lit(i).alias("level"), "digest") for i, level in enumerate([leaves, *levels])]
    return Forest(levels, reduce(DataFrame.union, tops))


def descend(forest: Forest, starts: DataFrame, lowest: int) -> DataFrame:
    """Every node of level ``lowest`` with its way down: ``starts`` with the node's ``place`` and ``digest``, and its ``path`` extended.

    ``starts`` holds each tree's top (``tree``, ``level``, ``digest``, ``path`` and any other columns).
    A path's segment holds the digests before and after the selected child.
    """
    starts = starts.withColumn("place", F.lit(0).cast("long"))
    here = starts.where(F.col("level") == len(forest.levels))
    for level in range(len(forest.levels), lowest, -1):
        records = forest.levels[level - 1].select("digest", "children").dropDuplicates(["digest"])
        width = F.length("children") / DIGEST_CHARS
        found = here.join(records, "digest").withColumn("digit", F.explode(F.sequence(F.lit(0), (width - 1).cast("int"))))
        here = select_child(found).withColumn("place", F.col("place") * FAN_OUT + F.col("digit")).select(starts.columns)
        here = here.union(starts.where(F.col("level") == level - 1))
    return here


def select_child(nodes: DataFrame) -> DataFrame:
    """Replace each node's ``digest`` by that of its child ``digit``, and add the other children to ``path``."""
    at = F.col("digit") * DIGEST_CHARS
    before = F.col("children").substr(F.lit(1), at)
    after = F.col("children").substr(at + DIGEST_CHARS + 1, F.length("children"))
    step = F.array(F.struct(before.alias("before"), after.alias("after")))
    return nodes.withColumn("path", F.concat("path", step)).withColumn("digest", F.col("children").substr(at + 1, F.lit(DIGEST_CHARS)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof (segments from the leaf up) lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def audit(docs: DataFrame, received: str) -> DataFrame:
    """Check a received copy of every document's text against the manifest of the table.

    ``received`` names the column with the copy. Returns, per document: ``doc_id``, its ``leaf``, the
    ``subroot`` of its source, the ``root``, ``proof_sha256`` (the digest of its proof's digests in
    order), ``folded_root`` (what the copy and the original proof lead to) and ``verified``, whether
    that is the root.

    A null source is a source of its own, before all others. Nulls in other fields have their own
    mark in the leaf. Repeated rows are leaves of their own, side by side. An empty table gives an
    empty result. Other columns may have any name.
    """
    fields = tuple(F.col(f"docs.{name}") for name in LEAF_FIELDS)
    copy = F.col(f"docs.{received}")
    changed = F.when(~copy.eqNullSafe(F.col("docs.text")), leaf_digest((*fields[:-1], copy)))
    tree = F.coalesce(F.concat(F.lit("="), F.col("docs.source")), F.lit("-"))
    leaves = docs.alias("docs").select(tree.alias("tree"), F.col("docs.doc_id"), leaf_digest(fields).alias("digest"), changed.alias("changed"))
    leaves = number_leaves(leaves, "doc_id", "digest")
    sources = grow(leaves, "doc_id", "changed")

    subroots = sources.tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "level", "digest")
    subroots = number_leaves(subroots.withColumnRenamed("level", "depth"), "source")
    whole = grow(subroots)
    top = whole.tops.select("tree", "level", "digest", F.col("digest").alias("root"), F.array().cast(PATH_TYPE).alias("path"))
    # A source's place among the subroots leads back to its name.
    ways = descend(whole, top, 0).select("place", "root", "path")
    starts = subroots.join(ways, "place").select(
        F.col("source").alias("tree"), F.col("depth").alias("level"), "digest", F.col("digest").alias("subroot"), "root", "path"
    )
    starts = materialize(starts)

    columns = ["doc_id", "digest", "changed", "subroot", "root", "path"]
    single = leaves.where("size = 1").drop("digest").join(starts.where("level = 0"), "tree").select(columns)
    if not sources.levels:
        return _verdicts(single)
    first = sources.levels[0]
    parents = descend(sources, starts.where("level > 0"), 1).join(first.select("digest", "children").dropDuplicates(["digest"]), "digest")
    asked = parents.join(first.select("tree", "place", "leaves"), ["tree", "place"]).withColumn("leaf", F.explode("leaves"))
    leaf = select_child(asked.withColumn("digit", F.col("leaf.place") % FAN_OUT)).select("leaf.doc_id", "digest", "leaf.changed", *columns[3:])
    return _verdicts(leaf.union(single))


def _verdicts(leaves: DataFrame) -> DataFrame:
    proof = F.reverse("path")
    others = F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
    found = leaves.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(others).alias("proof_sha256"),
        fold(F.coalesce("changed", "digest"), proof).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
