"""The trie of all conversation beginnings, and the tokens that sharing them saves.

Conversations that start with the same turns share a path from the root. A node stands for
one sequence of first turns; work on it (a cached prompt, say) serves all its members.

A node's identity is the exclusive or of hashes of its turns and their places, so running
totals find the nodes of a conversation, however many tasks its turns are spread over.
Figures of a whole subtree come from balanced parentheses: leaf paths are range-sorted and
cut into shards, each shard encodes its part of the trie, and matching parentheses delimit
every subtree. Paths that cross from one shard to the next occur in both, and are merged.

Nodes with one member need no such work: below them lies a single line of turns. Nor do
nodes with the members of their parent; they form a chain that counts as one node. Hence a
conversation of n chains shares its path with at least n others that leave it at different
places, and a table of N turns has no path of more than sqrt(2 * N) chains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.mixing import WORD
from riskframe.llm.parentheses import Parentheses
from riskframe.llm.rows import stored
from riskframe.operators.joins import skewed_lookup
from riskframe.session import ship_package

ROOT = "0:0"
#: Leaf paths encoded at once.
SHARD_LEAVES = 1 << 15
#: Ids joined into one text before hashing.
IDS_AT_ONCE_BITS = 16
NO_IDS = hashlib.sha256(b"").hexdigest()


def _slice_no() -> Column:
    """The task that gave a row its number."""
    return F.shiftright("place", 33)


def _from_earlier_slices(rows: DataFrame, **folds) -> DataFrame:
    """Adds what the earlier slices of each row's conversation come to (null for none).

    Slices are runs of rows in order of conversation, so only one conversation can reach
    from one slice into the next: the joined table has at most a row per slice."""
    totals = rows.groupBy("conv_id", "slice").agg(*[fold(value).alias(name) for name, (fold, value) in folds.items()])
    earlier = W.partitionBy("conv_id").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select("conv_id", "slice", F.count(F.lit(1)).over(earlier).alias("slices"), *[fold(name).over(earlier).alias(name) for name, (fold, _) in folds.items()])
    return rows.join(F.broadcast(totals.where("slices > 0").drop("slices")), ["conv_id", "slice"], "left")


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning of every conversation, the empty one included: conv_id, depth (turns),
    node, parent (the node one turn earlier), words of the last turn and total words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), said.alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.monotonically_increasing_id().alias("row_no"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "start", "said", "row_no"]
    placed = stored(rows, "turn-digests").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.select("conv_id", "said", "words", F.monotonically_increasing_id().alias("place")), "turns-in-order")
    in_slice = W.partitionBy("conv_id", "slice").orderBy("place")
    placed = _from_earlier_slices(placed.withColumn("slice", _slice_no()), n=(F.sum, F.lit(1)))
    depth = F.row_number().over(in_slice) + F.coalesce("n", F.lit(0))
    hashed = placed.withColumn("depth", depth.cast("long")).select(
        "conv_id", "slice", "place", "depth", "words", *[F.xxhash64(F.lit(i), "depth", "said").alias(f"h{i}") for i in (1, 2)]
    )
    running = {name: fold(value).over(in_slice) for name, (fold, value) in _TOTALS.items()}
    hashed = stored(hashed.withColumns({f"own_{name}": total for name, total in running.items()}), "turn-hashes")
    summed = _from_earlier_slices(hashed, **_TOTALS)
    x1, x2 = [F.col(f"own_x{i}").bitwiseXOR(F.coalesce(f"x{i}", F.lit(0))) for i in (1, 2)]
    later = summed.select(
        "conv_id", "depth", F.concat_ws(":", x1, x2).alias("node"),
        F.concat_ws(":", x1.bitwiseXOR(F.col("h1")), x2.bitwiseXOR(F.col("h2"))).alias("parent"),
        "words", (F.col("own_total") + F.coalesce("total", F.lit(0))).alias("total"),
    )
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = everyone.where(F.col("conv_id").isNotNull()).distinct().select(
        "conv_id", zero.alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        zero.alias("words"), zero.alias("total"),
    )
    return stored(later.unionByName(roots), "prefixes")


#: Running totals of a conversation: both halves of the node, and its words.
_TOTALS = {"x1": (F.bit_xor, "h1"), "x2": (F.bit_xor, "h2"), "total": (F.sum, "words")}


def _encode(paths: pa.ListArray) -> dict[str, pa.Array]:
    """Leaves and savings below each node of one shard, from its sorted leaf paths."""
    flat = paths.flatten()
    depth, node, weight = flat.field("depth"), flat.field("node"), flat.field("weight").to_numpy()
    sizes = pc.list_value_length(paths).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(owner)) - starts[owner]
    before = np.maximum(owner - 1, 0)
    there = (owner > 0) & (inside < sizes[before])
    same = pc.equal(node, node.take(pa.array(np.where(there, starts[before] + inside, 0))))
    new = ~(there & same.to_numpy(zero_copy_only=False))
    opened = np.bincount(owner[new], minlength=len(sizes))
    closed = np.append(0, sizes[:-1]) - (sizes - opened)
    closed[0] = 0
    # Between the nodes that a path closes and opens anew stands the leaf, a pair of its own.
    marks = np.repeat(np.tile([0, 1, 2, 0], len(sizes)), np.stack([closed, opened, np.ones_like(sizes), np.ones_like(sizes)], axis=1).ravel())
    marks = np.append(marks, np.zeros(sizes[-1], marks.dtype))
    tree = Parentheses(marks > 0)
    at = np.flatnonzero(marks == 1)
    close = tree.find_close(at)
    weights = np.zeros(len(marks), np.int64)
    weights[at] = weight[new]
    saved = np.cumsum(weights)
    kept = pa.array(np.flatnonzero(new))
    return {
        "node": node.take(kept),
        "depth": depth.take(kept),
        "weight": pa.array(weights[at]),
        "leaves": pa.array(tree.leaves(at, close).astype(np.int64)),
        "saved": pa.array(saved[close] - saved[at] + weights[at]),
        "on_first": pa.array(owner[new] == 0),
        "on_last": pa.array(close >= len(marks) - sizes[-1]),
    }


def subtree_totals(paths: DataFrame) -> DataFrame:
    """node, leaves and saved for every node on the `path` arrays (structs of depth, node and
    weight, from the root on), one row for each leaf: the leaves below the node, and the
    weights of the nodes below it, its own included."""
    ship_package(paths.sparkSession)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard, waiting, rows = TaskContext.get().partitionId(), 0, [], 0

        def encoded() -> pa.RecordBatch:
            found = _encode(pa.concat_arrays(waiting))
            number = pa.array(np.full(len(found["node"]), (task << 33) + shard))
            return pa.RecordBatch.from_pydict({"shard": number, **found})

        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_LEAVES):
                part = batch.column(0).slice(start, SHARD_LEAVES)
                if rows + len(part) > SHARD_LEAVES:
                    yield encoded()
                    shard, waiting, rows = shard + 1, [], 0
                waiting.append(part)
                rows += len(part)
        if waiting:
            yield encoded()

    schema = "shard long, node string, depth long, weight long, leaves long, saved long, on_first boolean, on_last boolean"
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("path")
    parts = stored(in_order.mapInArrow(per_task, schema), "trie-shards")
    # Nodes on a shard's last path and on the next one's first path were weighed in both. The
    # window over all shards has one row for each.
    following = parts.select("shard").distinct().select("shard", F.lead("shard").over(W.orderBy("shard")).alias("next"))
    heads = parts.where("on_first").select(F.col("shard").alias("next"), "node")
    twice = parts.where("on_last").join(following, "shard").join(heads, ["next", "node"])
    below = F.sum("weight").over(W.partitionBy("shard").orderBy(F.desc("depth")))
    twice = twice.select("node", F.lit(0).cast("long").alias("leaves"), (-below).alias("saved"))
    return parts.select("node", "leaves", "saved").unionByName(twice).groupBy("node").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )


def ids_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the ids of all conversations that end at the node,
    ascending and joined by commas. Ids are joined in blocks first, so a node where very
    many conversations end costs one task few rows."""
    ship_package(ends.sparkSession)
    placed = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "trie-ends")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = placed.groupBy("node", F.shiftright("place", IDS_AT_ONCE_BITS).alias("block")).agg(ids.alias("ids"))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    in_order = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return in_order.mapInArrow(per_task, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different sequence of first turns (role and text) of all conversations: node (its
    key), conv_id (its smallest member), depth (turns), parent_conv_id (the parent's
    conv_id; null for the root), n_convs (members), n_children, n_leaves (childless nodes in
    its subtree), saved_tokens (over its subtree, what all members but one repeat of each
    node's last text, in words) and ends_sha256 (the digest of `ids_digests`).

    Turns go by `turn`, null first; equal numbers by role, then by text. A null role or text
    counts as empty, and repeated turns as turns of their own. Rows without conv_id belong to
    no conversation and are left out. `conversations` may name further ones that have no
    turns. Without any conversation, there is no row."""
    members = prefixes(turns, conversations)
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.any_value(c).alias(c) for c in ("depth", "parent", "words", "total")],
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"]), "trie-children")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(None).cast(nodes.schema["conv_id"].dataType).alias("parent_conv_id")
    nodes = skewed_lookup(nodes.where("parent IS NOT NULL"), above, "parent").unionByName(
        nodes.where("parent IS NULL").select("*", none)
    )
    nodes = stored(nodes, "trie-parents")
    # Nodes of equal smallest member and number of members have the same members: a chain.
    chains = nodes.where("n_convs > 1").groupBy("conv_id", "n_convs").agg(
        F.min_by("node", "depth").alias("node"), F.min("depth").alias("depth"),
        F.min(F.col("total") - F.col("words")).alias("above"), ((F.col("n_convs") - 1) * F.sum("words")).alias("weight"),
    )
    chains = stored(chains, "trie-chains")
    leaves = nodes.where("n_children = 0").select("conv_id")
    steps = skewed_lookup(members.select("conv_id", "node"), chains.select("node", "depth", "weight"), "node")
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "weight"))).alias("path"))
    totals = subtree_totals(stored(paths.join(leaves, "conv_id"), "trie-paths"))
    chains = chains.join(totals, "node").select("conv_id", "n_convs", "above", "leaves", "saved")
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    repeated = (F.col("n_convs") - 1) * (F.col("total") - F.col("words") - F.col("above"))
    return nodes.join(chains, ["conv_id", "n_convs"], "left").join(ids_digests(ends), "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce(F.col("saved") - repeated, F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
