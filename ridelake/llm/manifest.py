"""Merkle manifest: one digest for a whole dataset, and a short proof for each of its rows.

Rows are leaves. Every run of ARITY nodes is hashed into a node of the next
level, in one tree for each part of the dataset; the parts' roots are the
leaves of one more tree. Only every STRIDE-th level is stored. A proof needs
the other levels too, so they are computed again, one aligned subtree at a
time, from the stored nodes below it, and are gone once its proofs are out.

Digests are lower-case hex SHA-256, and digests are hashed as that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import lookup
from ridelake.operators.ordering import number_rows
from ridelake.workspace import stored

ARITY = 8
#: Levels from one stored level to the next. A subtree has ARITY**STRIDE nodes at most.
STRIDE = 2


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value's UTF-8 length, a colon and the value; ``-`` for null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _subtrees(level: DataFrame, *carry: str) -> DataFrame:
    """The nodes of a stored level by subtree, with the levels in between: nodes, and hashes0 up to its root.

    A tree that is ``width`` nodes wide is hashed up to its single root and no further.
    """
    span = ARITY**STRIDE
    node = f"struct(int(place % {span}) AS at, hash{''.join(f', {name}' for name in carry)})"
    trees = level.groupBy("tree", "width", F.expr(f"place div {span} AS subtree")).agg(
        F.expr(f"sort_array(collect_list({node})) AS nodes")
    )
    trees = trees.selectExpr("*", "nodes.hash AS hashes0", "width AS width0")
    for k in range(STRIDE):
        run = f"sha2(array_join(slice(hashes{k}, int(run) * {ARITY} + 1, {ARITY}), ''), 256)"
        above = f"transform(sequence(0, (size(hashes{k}) - 1) div {ARITY}), run -> {run})"
        trees = trees.selectExpr(
            "*",
            f"CASE WHEN width{k} > 1 THEN {above} ELSE hashes{k} END AS hashes{k + 1}",
            f"(width{k} + {ARITY - 1}) div {ARITY} AS width{k + 1}",
        )
    return trees


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every STRIDE-th level of all trees, from the leaves to the roots.

    ``leaves`` (stored) has tree, place (from 0, without gaps), hash and width, the number of leaves in the tree.
    """
    levels = [leaves]
    while not levels[-1].where("width > 1").isEmpty():
        above = _subtrees(levels[-1]).select(
            "tree",
            F.col("subtree").alias("place"),
            F.get(f"hashes{STRIDE}", F.lit(0)).alias("hash"),
            F.col(f"width{STRIDE}").alias("width"),
        )
        levels.append(stored(above, "manifest-level"))
    return levels


def _proofs(level: DataFrame, above: DataFrame, *carry: str) -> DataFrame:
    """The nodes of a stored level with their proofs, given those of the next stored level."""

    trees = _subtrees(level, *carry).join(above.withColumnRenamed("place", "subtree"), ["tree", "subtree"])
    steps = []
    for k in range(STRIDE):
        at, hashes = f"int(node.at div {ARITY**k})", f"hashes{k}"
        left = f"array_join(slice({hashes}, {at} - {at} % {ARITY} + 1, {at} % {ARITY}), '')"
        right = f"array_join(slice({hashes}, {at} + 2, {ARITY - 1} - {at} % {ARITY}), '')"
        steps.append(f"CASE WHEN width{k} > 1 THEN array(struct({left} AS left, {right} AS right)) ELSE slice(proof, 1, 0) END")
    return trees.withColumn("node", F.explode("nodes")).selectExpr(
        "tree",
        f"subtree * {ARITY**STRIDE} + node.at AS place",
        "node.hash",
        *[f"node.{name}" for name in carry],
        "subroot",
        "root",
        f"concat({', '.join(steps)}, proof) AS proof",
    )


def proofs(rows: DataFrame, part: str, key: str, leaf: str, carry: str) -> DataFrame:
    """Every row with the manifest's root and the proof that it belongs to it.

    ``rows`` has the columns named: ``part`` says which tree a row is in,
    ``key`` orders the leaves of a tree, ``leaf`` is the row's digest and
    ``carry`` is returned as it is. Other columns are ignored. Null is a part
    of its own and comes first, as does a null key. Rows that share a key are
    ordered by digest, so the manifest doesn't depend on the order of input;
    repeated rows are leaves of their own. An empty table gives no rows.

    Returns key, leaf, carry, subroot (of the part), root and proof: for each
    level from the leaf up, the hashes left and right of the node in its run.
    """
    rows = rows.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("hash"), F.col(carry).alias("extra"))
    numbered = number_rows(rows, [F.col("part"), F.col("key"), F.col("hash")])
    parts = numbered.groupBy("part").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("width"))
    parts = stored(number_rows(parts, [F.col("part")], "tree").withColumnRenamed("part", "known"), "manifest-parts")
    leaves = numbered.join(lookup(parts), F.col("part").eqNullSafe(F.col("known")))
    leaves = leaves.select("tree", (F.col("position") - F.col("first")).alias("place"), "hash", "width", "key", "extra")
    levels = stored_levels(stored(leaves, "manifest-leaves"))

    # The parts' roots are the leaves of tree 0.
    subroots = levels[-1].select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), "hash", F.lit(parts.count()).alias("width"))
    top = stored_levels(stored(subroots, "manifest-subroots"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    found = top[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("hash").alias("root"), none.alias("proof"))
    for level in reversed(top[:-1]):
        found = _proofs(level, found)
    if len(top) == 1:  # a single part: its root is the root
        found = found.withColumn("hash", F.col("root"))
    found = found.select((F.col("place") + 1).alias("tree"), F.lit(0).alias("place"), F.col("hash").alias("subroot"), "root", "proof")
    for level in reversed(levels[1:-1]):
        found = _proofs(level, found)
    if len(levels) == 1:  # every part has one row
        found = levels[0].join(found.drop("place"), "tree")
    else:
        found = _proofs(levels[0], found, "key", "extra")
    return found.select(
        F.col("key").alias(key), F.col("hash").alias(leaf), F.col("extra").alias(carry), "subroot", "root", "proof"
    )


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to. It is the manifest's root only for the row that was proved."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
