"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

The rows of each group (a language) are the leaves of a binary tree in the order of
their ids, and the roots of the groups are the leaves of one more tree. Digests are
SHA-256, and a parent hashes the hex digests of its children.

Both sweeps are time-forward: every node has a label (level and place), and what a
node computes is a message to a label that is handled later. A sorted shuffle brings
messages to their block, a subtree of bounded height; within it a priority queue hands
them out in the order of the labels. The first sweep sends digests from children to
parents, the reversed one sends the upper part of each proof from parents to children.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tripforge.llm.storage import written
from tripforge.session import ship_package

#: Levels of a block; 1024 nodes are handled at a time.
LEVELS = 10
#: Columns of a document that its leaf covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: First byte of a step of a proof: no sibling, or the side of the 32 bytes that follow.
ALONE, LEFT, RIGHT = 0, 1, 2


def row_digest(*columns: Column) -> Column:
    """Hex digest of a row: `-` for each null, else the byte count, `:` and the value as text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _parent(children: list[bytes]) -> bytes:
    return sha256(b"".join([child.hex().encode() for child in children])).digest()


def _height(size: Column) -> Column:
    """Levels by which a block is reduced, in a tree with `size` nodes on the lowest level."""
    return F.when(size == 1, 0).otherwise(F.least(F.length(F.bin(size - 1)), F.lit(LEVELS)))


def sweep_up(leaves: list[bytes], levels: int) -> tuple[bytes, list[tuple[int, int, list[bytes]]]]:
    """Root of a block, and the children of each inner node (level, place, children) in the order of labels."""
    queue = [(1, place >> 1, place, digest) for place, digest in enumerate(leaves)]
    nodes = []
    while (label := queue[0][:2])[0] <= levels:
        children = []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        nodes.append((*label, children))
        heappush(queue, (label[0] + 1, label[1] >> 1, label[1], _parent(children)))
    return queue[0][3], nodes


def sweep_down(leaves: list[bytes], levels: int, above: bytes) -> list[bytes]:
    """Proof of each leaf of a block whose own proof is `above`."""
    sent = {(levels, 0): above}
    for level, place, children in reversed(sweep_up(leaves, levels)[1]):
        suffix = sent.pop((level, place))
        steps = [bytes([ALONE])] if len(children) == 1 else [bytes([RIGHT]) + children[1], bytes([LEFT]) + children[0]]
        for side, step in enumerate(steps):
            sent[level - 1, 2 * place + side] = step + suffix
    return [sent[0, place] for place in range(len(leaves))]


def _digests(nodes: pa.ListScalar) -> list[bytes]:
    return nodes.values.field("digest").to_pylist()


def _up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [sweep_up(_digests(nodes), levels)[0] for nodes, levels in zip(batch.column("nodes"), batch.column("levels").to_pylist())]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("tree", "block", "size")), pa.array(roots, pa.binary())], names=["tree", "block", "size", "digest"])


def _down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, (nodes, levels, above) in enumerate(zip(batch.column("nodes"), batch.column("levels").to_pylist(), batch.column("proof").to_pylist())):
            proofs = sweep_down(_digests(nodes), levels, above)
            repeated = pa.array([at] * len(proofs))
            columns = [batch.column("tree").take(repeated), nodes.values.field("row"), pa.array(proofs, pa.binary()), batch.column("top").take(repeated)]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "row", "proof", "top"])


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`rows` with `place`, counted from 0 in each group, and `size`, the rows of the group.

    Ranges of sorted rows are numbered on their own; only one row for each range and
    group is summed to tell where the ranges start.
    """
    ordered = written(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(F.col(group).alias("of_group"), "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    joined = ordered.join(starts, (part == F.col("part")) & F.col(group).eqNullSafe(F.col("of_group")))
    return joined.withColumn("place", F.col("at") + F.col("shift")).drop("at", "of_group", "part", "shift")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of each round, lowest first, and the root (tree, digest) of each tree.

    `nodes` has tree, place, size, digest and row, which comes back with its proof.
    """
    rounds = []
    while True:
        node = F.struct("place", "digest", "row")
        blocks = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block")).agg(F.max("size").alias("size"), F.sort_array(F.collect_list(node)).alias("nodes"))
        rounds.append(written(blocks.withColumn("levels", _height(F.col("size")))))
        roots = written(rounds[-1].mapInArrow(_up, "tree long, block long, size long, digest binary"))
        if (roots.agg(F.max("size")).first()[0] or 0) <= 1 << LEVELS:
            return rounds, roots.select("tree", "digest")
        above = F.ceil(F.col("size") / (1 << LEVELS)).cast("long")
        nodes = roots.select("tree", F.col("block").alias("place"), above.alias("size"), "digest", F.col("block").alias("row"))


def _descend(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """(tree, row, proof, top) of every lowest node, from the `proofs` (tree, proof, top) of the trees' roots."""
    proofs = proofs.withColumn("row", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        row = blocks.schema["nodes"].dataType.elementType["row"].dataType
        schema = StructType([StructField("tree", LongType()), StructField("row", row), StructField("proof", BinaryType()), StructField("top", BinaryType())])
        proofs = blocks.join(proofs.withColumnRenamed("row", "block"), ["tree", "block"]).mapInArrow(_down, schema)
    return proofs


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """(row, leaf, subroot, root, proof) of every row of `rows`, which stands whole in the struct `row`.

    `leaf` names the column of hex digests, `group` the column whose values have a tree
    each, and `order` the column that sorts its leaves; null comes first in both, and equal
    rows follow each other. A proof lists the siblings from the leaf up to the root. No
    row gives no row. Keep long columns out of `rows`, as they are moved with it.
    """
    ship_package(rows.sparkSession)
    leaves = rows.select(F.struct("*").alias("row"), F.unhex(leaf).alias("digest"), F.col(group).alias("group"), F.col(order).alias("order"))
    leaves = _placed(leaves, "group", ["order", "digest"])
    groups = _placed(leaves.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    trees = written(groups.select(F.col("group").alias("of_tree"), F.col("place").alias("tree"), F.col("size").alias("trees")))
    low, subroots = _climb(leaves.join(trees, F.col("group").eqNullSafe(F.col("of_tree"))).select("tree", "place", "size", "digest", "row"))
    high, root = _climb(subroots.join(trees, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "digest", F.struct("tree", "digest").alias("row")))
    upper = _descend(high, root.select("tree", F.lit(b"").alias("proof"), F.col("digest").alias("top")))
    upper = written(upper.select(F.col("row.tree").alias("tree"), "proof", F.col("row.digest").alias("top"), F.col("top").alias("root")))
    lower = _descend(low, upper.drop("root"))
    hexed = lambda column: F.lower(F.hex(column))
    dataset = upper.agg(F.first("root")).first()[0]
    return lower.select("row", F.col("row")[leaf].alias("leaf"), hexed("top").alias("subroot"), hexed(F.lit(dataset)).alias("root"), "proof")


def proof_steps(proof: bytes) -> list[tuple[int, str]]:
    """Side and hex digest of the sibling at each level from the leaf on; no digest for a node alone."""
    steps, at = [], 0
    while at < len(proof):
        side, at = proof[at], at + 1
        steps.append((side, "" if side == ALONE else proof[at:at + 32].hex()))
        at += 0 if side == ALONE else 32
    return steps


def fold(leaf: str, proof: bytes) -> str:
    """The root that a leaf gives with the siblings of a proof."""
    for side, sibling in proof_steps(proof):
        leaf = sha256((sibling + leaf if side == LEFT else leaf + sibling).encode()).hexdigest()
    return leaf


def _folded(leaves: pd.Series, proofs: pd.Series) -> pd.DataFrame:
    siblings = ["".join(sibling for _, sibling in proof_steps(proof)) for proof in proofs]
    return pd.DataFrame({"root": [fold(*pair) for pair in zip(leaves, proofs)], "proof": [sha256(text.encode()).hexdigest() for text in siblings]})


def verify_documents(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Check what was received of each document against the manifest of `docs`.

    `received` names, for fields that were delivered anew, the columns that hold the
    delivered values; other fields count as unchanged. Returns doc_id, leaf, subroot, root,
    proof_sha256 (of the siblings' hex digests in a row), folded_root (from the received
    row and the proof) and verified, whether that is the root. Documents may lack no
    column of `FIELDS`; others are not read. Repeated rows are leaves of their own.
    """
    received = received or {}
    leaf = row_digest(*[F.col(name) for name in FIELDS])
    delivered = row_digest(*[F.col(received.get(name, name)) for name in FIELDS])
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), delivered.alias("delivered"))
    proven = with_proofs(rows, "leaf", "lang", "doc_id")
    folded = proven.withColumn("folded", F.pandas_udf(_folded, "root string, proof string")("row.delivered", "proof"))
    return folded.select(
        "row.doc_id", "leaf", "subroot", "root", F.col("folded.proof").alias("proof_sha256"), F.col("folded.root").alias("folded_root"),
        (F.col("folded.root") == F.col("root")).alias("verified"),
    )
