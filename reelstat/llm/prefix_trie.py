"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes, so the trie shows
which beginnings are common and how much text is saved by processing each
shared prefix once. A node is a sequence of first turns; it is known by its
depth and a 128-bit digest that grows turn by turn.

Subtree totals are rolled up in bands of a fixed number of depths. First each
node adds its values to its ancestors of the same band. Then, from the deepest
band up, the completed totals of a band's top nodes go to their ancestors in
the band above. So a node never turns into more rows than a band has depths,
and there is one round for each band, not for each depth. Bands are as high as
the root of the greatest depth, which keeps both numbers small.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.scratch import Scratch

#: Depths that a band has at least.
LEAST_BAND = 8
#: Ids that are joined to one piece of text before a node's ids are digested.
PIECE_IDS = 10_000
NODE = ["depth", "high", "low"]
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def band_height(turns: DataFrame) -> int:
    """Depths of a band for these turns: the root of the most turns that a conversation has."""
    most = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    return max(LEAST_BAND, math.isqrt(most) + 1)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, band: int) -> DataFrame:
    """One row per conversation and depth, from the root at depth 0: the node it passes there.

    ``above`` has the digests of the last ``band`` nodes before it, ``chars`` the
    code points of its last text, and ``ends`` tells whether the conversation
    stops there. A conversation's turns are sorted by one task, which spills
    and keeps only the running digest.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select("conv_id", F.lit(True).alias("said"), "turn", role.alias("role"), text.alias("text")).unionByName(
        ids.distinct().select("conv_id", F.lit(False).alias("said"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    )
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    # Only the hashes of a text go through the windows that follow.
    numbered = rows.select("conv_id", "said", "turn", "role", "text", (F.row_number().over(order) - 1).alias("depth"))
    hashed = lambda *parts: F.when(F.col("said"), F.xxhash64(*parts)).otherwise(F.lit(0).cast("long"))
    hashes = numbered.select(
        "conv_id", "depth", F.length("text").cast("long").alias("chars"), hashed("depth", "role", "text").alias("one"), hashed("text", "role", "depth").alias("other")
    )
    order = Window.partitionBy("conv_id").orderBy("depth")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = hashes.select(
        "conv_id", "depth", "chars", F.bit_xor("one").over(running).alias("high"), F.bit_xor("other").over(running).alias("low")
    )
    return digests.select(
        "conv_id",
        *NODE,
        "chars",
        F.collect_list(F.struct(*NODE)).over(order.rowsBetween(-band, -1)).alias("above"),
        F.lead("depth").over(order).isNull().alias("ends"),
    )


def end_digests(paths: DataFrame) -> DataFrame:
    """For every node at which conversations stop, the SHA-256 of their ids: ascending, decimal, joined by commas.

    Ids are dealt out by node and id, so the many ids of a common conversation
    are sorted and joined by many tasks; the last step reads one piece of text
    for each PIECE_IDS of them and keeps the state of one digest.
    """
    ids = paths.where("ends").select(*NODE, "conv_id")
    ids = ids.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple] = []
            last, joined = None, []
            for *node, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if node != last or len(joined) == PIECE_IDS:
                    last, joined = node, []
                    pieces.append((*node, conv_id, joined))
                joined.append(str(conv_id))
            columns = list(zip(*pieces)) or [[]] * 5
            yield pa.record_batch([*columns[:4], [",".join(piece) for piece in columns[4]]], schema=piece_schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *node, _, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if node == last:
                    state.update(b",")
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = node, hashlib.sha256()
                state.update(piece.encode())
            if done:
                yield pa.record_batch(list(zip(*done)), schema=digest_schema)
        if last:
            yield pa.record_batch([[value] for value in (*last, state.hexdigest())], schema=digest_schema)

    node_fields = [("depth", pa.int32()), ("high", pa.int64()), ("low", pa.int64())]
    piece_schema = pa.schema([*node_fields, ("conv_id", pa.int64()), ("piece", pa.string())])
    digest_schema = pa.schema([*node_fields, ("ends_sha256", pa.string())])
    pieces = ids.mapInArrow(join, "depth int, high long, low long, conv_id long, piece string")
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return pieces.mapInArrow(digest, "depth int, high long, low long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], band: int, scratch: Scratch) -> DataFrame:
    """The sum of each of ``values`` over the subtree of every node, by bands of ``band`` depths."""
    sums, number = [F.sum(value).alias(value) for value in values], F.floor(F.col("depth") / band).cast("int")
    inside = F.concat(F.array(F.struct(*NODE)), F.slice(F.reverse("above"), F.lit(1), F.col("depth") % band))
    totals = nodes.select(F.explode(inside).alias("node"), *values).select("node.*", *values).groupBy(*NODE).agg(*sums)
    totals = scratch.store(totals.withColumn("band", number), "within-bands", "band")
    tops = nodes.where((F.col("depth") % band == 0) & (F.col("depth") > 0)).select(*NODE, "above", number.alias("band"))
    tops = scratch.store(tops, "tops", "band")
    whole = None
    for at in range(totals.agg(F.max("band")).first()[0] or 0, -1, -1):
        part = totals.where(F.col("band") == at).drop("band")
        if whole is not None:
            passed = below.join(tops.where(F.col("band") == at + 1), NODE).select(F.explode("above").alias("node"), *values)
            part = part.unionByName(passed.select("node.*", *values)).groupBy(*NODE).agg(*sums)
        below = scratch.store(part, f"band-{at}")
        whole = below if whole is None else whole.unionByName(below)
    return whole


def prefix_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    A conversation's turns are ordered by ``turn``, null first, and equal ones
    by role and text; null roles and texts count as empty, and a repeated row is
    a further turn. ``conversations`` may name more ids, of conversations
    without any turn, which are members of the root alone. Further columns are
    not read, and without any conversation there is no node.

    Columns: ``conv_id`` and ``depth`` name a node by its smallest member,
    ``parent_conv_id`` is its parent's; ``n_convs`` counts members,
    ``n_children`` children and ``n_leaves`` the subtree's nodes without any.
    ``saved_tokens`` sums over the subtree, for each node, the code points of its
    last text times its members but one. ``ends_sha256`` digests the ids of the
    conversations that stop at the node.
    """
    band = band_height(turns)
    paths = scratch.store(conversation_paths(turns, conversations, band), "paths")
    # All members of a node agree in what is above it; the smallest one's row stands for them.
    nodes = paths.groupBy(*NODE).agg(F.min(F.struct("conv_id", "chars", "above")).alias("first"), F.count("*").alias("n_convs"))
    nodes = scratch.store(nodes.select(*NODE, "first.*", "n_convs"), "nodes")
    parent = F.get("above", F.size("above") - 1)
    children = nodes.where("depth > 0").groupBy(parent.alias("node")).agg(F.count("*").alias("n_children")).select("node.*", "n_children")
    valued = nodes.join(children, NODE, "left").select(
        *NODE,
        "conv_id",
        "above",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    valued = scratch.store(valued, "valued")
    totals = subtree_totals(valued, ["n_leaves", "saved_tokens"], band, scratch)
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        valued.drop("n_leaves", "saved_tokens")
        .withColumn("parent", parent)
        .join(totals, NODE)
        .join(end_digests(paths), NODE, "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
        )
    )
