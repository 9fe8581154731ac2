"""Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each group are the leaves of a tree in which every eight consecutive
nodes have a parent; the group roots are the leaves of one more tree. Changing, adding
or removing any row changes the root, and a row is checked against the root with its
proof alone.

1. Number the leaves of each group in order, by range partitions and offsets.
2. Builders take aligned stretches of 512 leaves and append each node to a log as soon
   as it is complete. That is postorder, so the place of any node in the log of its
   tree follows from the sizes of complete subtrees, without an index. The top nodes of
   the stretches are the leaves of the next builders, until one node is left.
3. A proof is read from the log top down: the siblings above a stretch are the same for
   all its rows, those inside are looked up at their computed places.

No task holds more than one stretch at a time, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amrlake.llm.ordering import group_key, numbered
from amrlake.llm.tables import broadcast_if_small, stored

ARITY = 8
# Levels that one builder adds above its leaves.
BUILDER_LEVELS = 3
STRETCH = ARITY**BUILDER_LEVELS
PROOF = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))
PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row as lowercase hex: each value as UTF-8 byte count, ``:`` and text, NULL as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256
    )


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nodes_at(level: int, leaves: int) -> int:
    """Nodes that a tree of ``leaves`` leaves has at a level."""
    return -(-leaves // ARITY**level)


def _completed(leaves: int) -> int:
    """Nodes that are complete once ``leaves`` leaves have been appended."""
    total = 0
    while leaves:
        total += leaves
        leaves //= ARITY
    return total


def log_position(level: int, index: int, leaves: int) -> int:
    """Place of a node in the log of its tree, from 0.

    A full subtree is complete with its last leaf, right after its children. Nodes with
    fewer leaves follow when the tree is closed, the lowest first.
    """
    last = (index + 1) * ARITY**level
    if last <= leaves:
        return _completed(last - 1) + level
    full_levels = 0
    while leaves % ARITY ** (full_levels + 1) == 0:
        full_levels += 1
    return _completed(leaves) + level - full_levels - 1


def _build(base: int):
    """Builder of the levels above ``base``: gives all nodes of its stretch in the order of the log."""

    def build(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("_index")
        tree, leaves = stretch["_tree"][0].as_py(), stretch["_rows"][0].as_py()
        level, first, nodes = base, stretch["_index"][0].as_py(), stretch["_digest"].to_pylist()
        log = []
        while True:
            log += [(log_position(level, first + i, leaves), level, first + i, node) for i, node in enumerate(nodes)]
            if level == base + BUILDER_LEVELS or nodes_at(level, leaves) == 1:
                break
            nodes = [digest_of("".join(nodes[i : i + ARITY])) for i in range(0, len(nodes), ARITY)]
            level, first = level + 1, first // ARITY
        log.sort()
        positions, levels, indexes, digests = zip(*log, strict=True)
        stretch_no = stretch["_stretch"][0].as_py()
        return pa.table(
            {
                "_tree": pa.array([tree] * len(log), pa.string()),
                "_stretch": pa.array([stretch_no] * len(log), pa.int64()),
                "_rows": pa.array([leaves] * len(log), pa.int64()),
                "_position": pa.array(positions, pa.int64()),
                "_level": pa.array(levels, pa.int32()),
                "_index": pa.array(indexes, pa.int64()),
                "_digest": pa.array(digests, pa.string()),
            }
        )

    return build


def in_stretches(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_stretch", F.floor(F.col("_index") / STRETCH))


def append_log(leaves: DataFrame) -> list[DataFrame]:
    """Build all trees; returns the stored log of each round of builders, the lowest first.

    ``leaves`` has _tree, _index, _rows and _digest. A log row is a node with its
    _position in the log of its tree; nodes between two rounds stand in both.
    """
    schema = "_tree string, _stretch long, _rows long, _position long, _level int, _index long, _digest string"
    nodes, logs = leaves.select("_tree", "_index", "_rows", "_digest"), []
    largest = leaves.agg(F.max("_rows")).first()[0] or 0
    while not logs or nodes_at(BUILDER_LEVELS * len(logs), largest) > 1:
        base = BUILDER_LEVELS * len(logs)
        built = in_stretches(nodes).groupBy("_tree", "_stretch").applyInArrow(_build(base), schema)
        logs.append(stored(built, f"log_{base}"))
        top = logs[-1].where((F.col("_level") == base + BUILDER_LEVELS) & (F.col("_rows") > ARITY ** (base + BUILDER_LEVELS)))
        nodes = top.select("_tree", "_index", "_rows", "_digest")
    return logs


def tree_roots(logs: list[DataFrame]) -> DataFrame:
    """The last node of each tree's log: (_tree, _digest)."""
    roots = []
    for nth, log in enumerate(logs):
        smaller = STRETCH**nth if nth else 0
        finished = log.where((F.col("_rows") > smaller) & (F.col("_rows") <= STRETCH ** (nth + 1)))
        last = finished.groupBy("_tree").agg(F.max_by("_digest", "_position").alias("_digest"))
        roots.append(last)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def _extract(base: int):
    """Reader of proofs: puts the siblings inside a stretch before those above it."""

    def extract(wanted: pa.Table, log: pa.Table) -> pa.Table:
        digests, above = {}, []
        for position, digest, proof in zip(*(log[c].to_pylist() for c in ("_position", "_digest", "_above")), strict=True):
            if position is None:
                above = [(step["left"], step["right"]) for step in proof]
            else:
                digests[position] = digest
        runs: dict[tuple[int, int], str] = {}

        def run(level: int, parent: int, leaves: int) -> str:
            """The digests of all children of a node, one after the other."""
            if (level, parent) not in runs:
                children = range(parent * ARITY, min((parent + 1) * ARITY, nodes_at(level, leaves)))
                runs[level, parent] = "".join(digests[log_position(level, child, leaves)] for child in children)
            return runs[level, parent]

        lefts, rights, ends = [], [], [0]
        for index, leaves in zip(wanted["_index"].to_pylist(), wanted["_rows"].to_pylist(), strict=True):
            for level in range(base, base + BUILDER_LEVELS):
                if nodes_at(level, leaves) == 1:
                    break
                parent, own = divmod(index, ARITY)
                siblings = run(level, parent, leaves)
                lefts.append(siblings[: 64 * own])
                rights.append(siblings[64 * (own + 1) :])
                index = parent
            for left, right in above:
                lefts.append(left)
                rights.append(right)
            ends.append(len(lefts))
        steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
        return wanted.append_column("_proof", proofs.cast(PROOF_TYPE))

    return extract


def read_proofs(wanted: DataFrame, logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add _proof to leaves given by _tree, _index and _rows.

    ``above`` has (_tree, _above): what follows in a proof behind the root of that tree.
    """
    sizes = logs[0].where("_index = 0 AND _level = 0").select("_tree", "_rows")
    ends = sizes.join(above, "_tree")
    upper = None
    for nth in reversed(range(len(logs))):
        base, log = BUILDER_LEVELS * nth, logs[nth]
        finished = ends.where((F.col("_rows") > (STRETCH**nth if nth else 0)) & (F.col("_rows") <= STRETCH ** (nth + 1)))
        passed = finished.select("_tree", F.lit(0).cast("long").alias("_stretch"), "_above")
        if upper is not None:
            passed = passed.unionByName(upper)
        slices = log.select("_tree", "_stretch", "_position", "_digest").unionByName(passed, allowMissingColumns=True)
        # New column identities, as the rows may come from the same log.
        slices = slices.toDF(*slices.columns)
        rows = wanted if nth == 0 else log.where(F.col("_level") == base).select("_tree", "_index", "_rows")
        rows = in_stretches(rows)
        schema = T.StructType([*rows.schema, T.StructField("_proof", PROOF)])
        keys = ["_tree", "_stretch"]
        proved = rows.groupBy(*keys).cogroup(slices.groupBy(*keys)).applyInArrow(_extract(base), schema)
        if nth == 0:
            return proved.drop("_stretch")
        upper = stored(proved.select("_tree", F.col("_index").alias("_stretch"), F.col("_proof").alias("_above")), "proofs")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Add subroot, root and proof to rows that carry their digest in ``leaf_col``.

    Groups come in the byte order of their text, NULL first, and form a tree each. Within
    a group, rows come by ``order_col``, NULL first, then by digest, so repeated rows and
    equal ids give the same root in whatever order they were stored. A group of one row
    has that row's digest as its subroot. An empty table gives no rows. ``proof`` lists,
    level by level, the digests left and right of the node. Columns with these names, and
    names that start with ``_``, are replaced; all others are kept.
    """
    own = [c for c in rows.columns if not c.startswith("_") and c not in ("subroot", "root", "proof")]
    keyed = rows.select(*own, group_key(F.col(group_col)).alias("_tree"), F.col(order_col).alias("_order"), F.col(leaf_col).alias("_digest"))
    leaves = numbered(keyed, "_tree", ["_order", "_digest"])
    logs = append_log(leaves)

    subroots = stored(tree_roots(logs).select(F.col("_tree").alias("_group"), "_digest", F.lit("").alias("_tree")), "subroots")
    groups = numbered(subroots, "_tree", ["_group"])
    group_logs = append_log(groups)
    root = tree_roots(group_logs).first()
    end = rows.sparkSession.createDataFrame([("", [])], T.StructType().add("_tree", "string").add("_above", PROOF))
    above = read_proofs(groups.select("_group", "_tree", "_index", "_rows"), group_logs, end)
    above = stored(above.select(F.col("_group").alias("_tree"), F.col("_proof").alias("_above")), "above")

    named = subroots.select(F.col("_group").alias("_tree"), F.col("_digest").alias("subroot"))
    wanted = leaves.drop("_digest", "_order").join(broadcast_if_small(named), "_tree")
    proved = read_proofs(wanted, logs, above)
    whole = F.lit(root["_digest"] if root else None).cast("string").alias("root")
    return proved.select(*own, "subroot", whole, F.col("_proof").alias("proof"))
