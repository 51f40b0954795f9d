"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row's digest is a leaf. Within a group, such as a source, leaves stand in
order, and every 16 consecutive nodes become a parent whose digest is that of
theirs, until one is left, the group's root. The roots of all groups are combined
in the same way. What is stored is content-addressed: a node's record is its
children's digests, and their hash is the key that finds it.

A row's proof is the digests beside its path to the root. A request for it
descends from the root by the hexadecimal digits of its rank, and at each node
collects the children that it doesn't follow; turned round, these segments rebuild
the root from the leaf. Requests that share nodes share the steps there, so proofs
for a whole dataset open every node once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordered import number_in_groups
from sparkwright.session import materialize

HEX = 64  # digits of a SHA-256 digest
_NO_PATH = "array<struct<digit: int, siblings: string>>"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields in order: ``-`` for null, else byte count, a colon and the value."""
    def part(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


@dataclass(frozen=True)
class Tree:
    """Trees of 16-fold nodes, one per group.

    ``leaves`` has ``group, rank, digest`` and the caller's columns, ``roots`` has
    ``group, height, digest``, and ``levels[i]`` holds the nodes ``i + 1`` steps above
    the leaves: ``group, rank, height, children, digest``.
    """

    leaves: DataFrame
    roots: DataFrame
    levels: list[DataFrame]


@dataclass(frozen=True)
class Manifest:
    """The groups' trees and the tree over their roots; ``root`` is null for an empty dataset."""

    groups: Tree
    top: Tree
    root: str | None


def _grow(rows: DataFrame, order: list[str]) -> Tree:
    """Build the tree of every group of ``rows(group, digest, ...)`` from the leaves up."""
    # A tree of n leaves is as high as n - 1 has hexadecimal digits.
    height = F.when(F.col("n") > 1, F.length(F.hex(F.col("n") - 1))).otherwise(0)
    ranked = number_in_groups(rows, ["group"], order, out="rank", size="n")
    leaves = materialize(ranked.withColumn("height", height).drop("n"), "leaves")
    nodes, levels = leaves, []
    roots = [leaves.where("height = 0")]
    for level in range(1, (leaves.agg(F.max("height")).first()[0] or 0) + 1):
        run = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda node: node["digest"])
        nodes = materialize(nodes.where(F.col("height") >= level)
                                 .groupBy("group", "height", F.shiftright("rank", 4).alias("rank"))
                                 .agg(F.array_join(run, "").alias("children"))
                                 .withColumn("digest", F.sha2("children", 256)), f"nodes-{level}")
        levels.append(nodes)
        roots.append(nodes.where(F.col("height") == level))
    return Tree(leaves, reduce(DataFrame.unionByName, [r.select("group", "height", "digest") for r in roots]), levels)


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds ``row_digest`` of what it vouches for.

    Leaves are ordered by ``order`` (null first), then by digest, and groups bytewise by
    name, with a null group first. Repeated rows are leaves of their own. Columns of
    ``rows`` come back with the leaves, under the names they have.
    """
    # Distinct from all names, and sorted before them, is a missing one.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    carried = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    groups = _grow(rows.select(name.alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), carried),
                   ["order", "digest"])
    top = _grow(groups.roots.select(F.lit("").alias("group"), F.col("group").alias("member"), "digest",
                                    F.col("height").alias("steps")), ["member"])
    root = top.roots.first()
    return Manifest(groups, top, root and root["digest"])


def _step(record: Column, digit: Column) -> Column:
    """What a request collects at a node when it follows the child ``digit``."""
    siblings = F.concat(F.substring(record, F.lit(1), digit * HEX), F.substring(record, digit * HEX + HEX + 1, F.lit(16 * HEX)))
    return F.array(F.struct(digit.alias("digit"), siblings.alias("siblings")))


def _records(level: DataFrame) -> DataFrame:
    """Digest to children; equal nodes are one record."""
    return level.groupBy("digest").agg(F.first("children").alias("children"))


def _descend(starts: DataFrame, tree: Tree, requests: DataFrame, lowest: int) -> DataFrame:
    """Follow requested ranks from ``starts(group, height, digest, path)`` down to the level ``lowest``."""
    here = starts.where("false").select("group", F.lit(0).cast("long").alias("rank"), "digest", "path")
    for level in range(len(tree.levels), lowest - 1, -1):
        entering = starts.where(F.col("height") == level)
        here = here.unionByName(entering.select("group", F.lit(0).cast("long").alias("rank"), "digest", "path"))
        if level > lowest:
            wanted = requests.select("group", F.shiftright("rank", 4 * (level - 1)).alias("rank")).distinct()
            digits = F.sequence(F.lit(0), (F.length("children") / HEX).cast("int") - 1)
            here = (here.join(_records(tree.levels[level - 1]), "digest")
                        .select("group", "rank", "path", "children", F.explode(digits).alias("digit"))
                        .select("group", (F.col("rank") * 16 + F.col("digit")).alias("rank"),
                                F.substring("children", F.col("digit") * HEX + 1, F.lit(HEX)).alias("digest"),
                                F.concat("path", _step(F.col("children"), F.col("digit"))).alias("path"))
                        .join(wanted, ["group", "rank"], "left_semi"))
    return here


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Every requested leaf with its ``subroot`` and ``path`` to the root.

    ``requests`` are rows of ``manifest.groups.leaves``, by default all. ``path`` goes
    from the leaf up: at each node the leaf's own place, ``digit``, and the joined
    digests of its ``siblings``. ``proof_digest`` and ``fold`` evaluate it.
    """
    requests = manifest.groups.leaves if requests is None else requests
    groups = requests.select(F.col("group").alias("member")).distinct()
    members = manifest.top.leaves.join(groups, "member", "left_semi")
    start = manifest.top.roots.withColumn("path", F.array().cast(_NO_PATH))
    subroots = materialize(
        _descend(start, manifest.top, members, 0).join(members.select("rank", "member", "steps"), "rank")
        .select(F.col("member").alias("group"), F.col("steps").alias("height"), "digest", "path"), "subroots")

    # The last step is taken with each request, so paths to leaves are never stored.
    above = subroots.where("height = 0").select("group", F.lit(0).cast("long").alias("above"), "path",
                                                F.lit(None).cast("string").alias("children"))
    if manifest.groups.levels:
        parents = _descend(subroots, manifest.groups, requests, 1).join(_records(manifest.groups.levels[0]), "digest")
        above = above.unionByName(parents.select("group", F.col("rank").alias("above"), "path", "children"))
    last = F.when(F.col("children").isNull(), F.array().cast(_NO_PATH)).otherwise(
        _step(F.col("children"), F.col("rank").bitwiseAND(F.lit(15)).cast("int")))
    return (requests.withColumn("above", F.shiftright("rank", 4)).join(above, ["group", "above"])
                    .join(subroots.select("group", F.col("digest").alias("subroot")), "group")
                    .select("row.*", "subroot", F.reverse(F.concat("path", last)).alias("path")))


def proof_digest(path: str) -> Column:
    """SHA-256 of all sibling digests of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.col(f"{path}.siblings"), ""), 256)


def fold(leaf: str, path: str) -> Column:
    """The root that a leaf digest leads to along a path; only the original leaf gives the manifest's."""
    def parent(node: Column, step: Column) -> Column:
        at = step["digit"] * HEX
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), at), node,
                               F.substring(step["siblings"], at + 1, F.lit(16 * HEX))), 256)

    return F.aggregate(path, F.col(leaf), parent)
