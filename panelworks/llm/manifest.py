"""A Merkle manifest of a dataset: one root digest, and for every row the proof that leads to it.

The rows of each group form a binary tree, and the roots of the groups form
one more.  Digests travel as messages from children to parents, by time-forward
processing: a sorted shuffle is the external priority queue that brings the
nodes of one block of a tree together in label order, and inside a block a
heap hands each digest on to the parent.  A reversed sweep then delivers to
each leaf what lies between it and the root.  A block has a fixed number of
leaves, so no task grows with the size of a group.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.session import work_dir

_NULL = "-"
_NODE = "tree string, place bigint, nodes bigint, digest string"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_STEPS = "array<struct<before:string, after:string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Lowercase hex SHA-256 of a row: each value as `<UTF-8 bytes>:<text>`, null as `-`, all joined."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit(_NULL)) for t in texts]).cast("binary"), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that `digest` leads to when the digests of `proof` are added level by level."""
    return F.aggregate(
        proof,
        digest,
        lambda h, step: F.sha2(F.concat(F.coalesce(step["before"], F.lit("")), h, F.coalesce(step["after"], F.lit(""))).cast("binary"), 256),
    )


def proof_digests(proof: Column) -> Column:
    """All digests of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(F.coalesce(s["before"], F.lit("")), F.coalesce(s["after"], F.lit("")))), "")


def _sha256(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: int, bits: int) -> int:
    """Levels above the nodes of one block: all of a small tree, else as many as make the block one node."""
    return min(bits, (nodes - 1).bit_length())


def forward(digests: Sequence[str], levels: int) -> list[tuple[int, int, str]]:
    """(level, place, digest) of all nodes over `digests`, in label order; the last is the top.

    A node's digest is sent to its parent, which finds it at the head of the
    queue when its own turn comes.
    """
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    done = []
    while queue:
        level, place, digest = heapq.heappop(queue)
        done.append((level, place, digest))
        if level == levels:
            continue
        pair = [digest]
        if queue and queue[0][:2] == (level, place + 1):
            done.append(heapq.heappop(queue))
            pair.append(done[-1][2])
        heapq.heappush(queue, (level + 1, place // 2, _sha256(*pair)))
    return done


def backward(done: Sequence[tuple[int, int, str]], levels: int, above: list) -> list[list]:
    """For each leaf its (before, after) steps up to the root, `above` being those of the top."""
    digests = {(level, place): digest for level, place, digest in done}
    waiting = {(levels, 0): above}
    for level, place, _ in reversed(done):
        if not level:
            break
        steps = waiting.pop((level, place))
        left, right = (level - 1, 2 * place), (level - 1, 2 * place + 1)
        waiting[left] = [(None, digests.get(right)), *steps]
        if right in digests:
            waiting[right] = [(digests[left], None), *steps]
    return [waiting[0, place] for place in range(len(waiting))]


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """`rows` with `place`, the rank in its `tree` by `order`, and `nodes`, the size of the tree.

    Rows are sorted over many partitions, so a tree may be of any size.
    """
    index = F.monotonically_increasing_id()
    sorted_rows = rows.orderBy("tree", *order).withColumns({"_part": F.shiftright(index, 33), "_at": index}).checkpoint()
    parts = sorted_rows.groupBy(F.col("tree").alias("_tree"), F.col("_part").alias("_of")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_tree", "_of", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("nodes"))
    placed = sorted_rows.join(offsets, (F.col("tree") == F.col("_tree")) & (F.col("_part") == F.col("_of")))
    return placed.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "nodes")


def _block(bits: int) -> Column:
    return F.shiftright("place", bits).alias("block")


def _risen(nodes: DataFrame, bits: int) -> DataFrame:
    """The top node of each block."""

    def rise(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["nodes"][0].as_py()
        top = forward(block["digest"].to_pylist(), _levels(size, bits))[-1][2]
        place = block["place"][0].as_py() >> bits
        return pa.table({"tree": [block["tree"][0].as_py()], "place": [place], "nodes": [-(-size >> bits)], "digest": [top]}, _arrow_nodes())

    return nodes.select("tree", "place", "nodes", "digest", _block(bits)).groupBy("tree", "block").applyInArrow(rise, _NODE)


def _arrow_nodes() -> pa.Schema:
    return pa.schema([("tree", pa.string()), ("place", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())])


def _climbed(nodes: DataFrame, bits: int) -> list[DataFrame]:
    """`nodes`, then the tops of their blocks, and so on until each tree is one node."""
    stages = [nodes]
    while (stages[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        stages.append(_risen(stages[-1], bits).checkpoint())
    return stages


def _delivered(nodes: DataFrame, above: DataFrame, bits: int) -> DataFrame:
    """`nodes` with `proof` and `subroot`; `above` has those of each block's top, under its `tree` and `place`."""
    columns = [c for c in nodes.columns if c != "digest"] + ["digest"]

    def deliver(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _levels(block["nodes"][0].as_py(), bits)
        steps = [(s["before"], s["after"]) for s in top["proof"][0].as_py()]
        proofs = backward(forward(block["digest"].to_pylist(), levels), levels, steps)
        ends = [0]
        for p in proofs:
            ends.append(ends[-1] + len(p))
        flat = [pa.array([s[side] for p in proofs for s in p], pa.string()) for side in (0, 1)]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, fields=list(_STEP)))
        subroot = pa.array([top["subroot"][0].as_py()] * len(proofs), pa.string())
        return block.select(columns).append_column("proof", listed).append_column("subroot", subroot)

    schema = ", ".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in columns)
    blocks = nodes.select(*columns, _block(bits)).groupBy("tree", "block")
    tops = above.select("tree", "place", "proof", "subroot").groupBy("tree", "place")
    return blocks.cogroup(tops).applyInArrow(deliver, f"{schema}, proof {_STEPS}, subroot string")


def _descended(stages: list[DataFrame], above: DataFrame, bits: int) -> DataFrame:
    for nodes in reversed(stages[:-1]):
        above = _delivered(nodes, above, bits)
    return above


def merkle_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    group: str,
    key: str,
    carried: dict[str, Callable[[Column], Column]] | None = None,
    block_bits: int = 12,
) -> DataFrame:
    """`key`, `leaf`, `subroot`, `root` and `proof` for every row.

    A leaf is the `row_digest` of `columns`.  The leaves of each `group`
    ascend by `key` (null first; rows with the same key by digest), and every
    two neighbours, or a last one alone, become their digest until one is
    left: the subroot.  The subroots ascend by group, null first, and
    likewise give the root.  A table without rows gives no row, and one row
    is its own root.  `proof` lists for each level the digest before and
    after the node on the way; both are null where a node went up alone.

    `carried` adds small columns made from the row while it is read; each
    function gets the leaf.  Columns that take no part are ignored.  A block
    holds 2 to the power `block_bits` nodes.
    """
    extra = {f"_{name}": make for name, make in (carried or {}).items()}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(_NULL))
    work_dir(rows.sparkSession)
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), row_digest(columns).alias("digest"), *[make(row_digest(columns)).alias(n) for n, make in extra.items()])
    groups = _climbed(_ranked(leaves, ["key", "digest"]), block_bits)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = _climbed(_ranked(subroots, ["group"]), block_bits)
    top = forest[-1].first()
    tops = _descended(forest, forest[-1].withColumns({"proof": F.array().cast(_STEPS), "subroot": F.lit(None).cast("string")}), block_bits)
    above = tops.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"))
    proven = _descended(groups, above, block_bits) if len(groups) > 1 else groups[0].join(above.drop("place"), "tree")
    return proven.select(
        F.col("key").alias(key),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(top.digest if top else None).cast("string").alias("root"),
        "proof",
        *[F.col(n).alias(n[1:]) for n in extra],
    )
