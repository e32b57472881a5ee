"""The trie of all beginnings that conversations share, to see how many tokens a cache of prefixes would save.

A turn becomes a fixed-width big-endian id (a digest of its role and text, then the text's length), and a conversation the
string of its ids. The strings are sorted over the cluster, and each run of them goes into an adaptive radix tree of its
own, of which only whole turns become nodes. All nodes of a run are final there but those on its border, the paths of its
first and last string, which neighbouring runs may share. These few are merged by their digests, and what they add to each
other is summed over ancestors 1, 2, 4, ... turns above. So no shared beginning, however common, gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.components import stored
from fieldledger.llm.radix_tree import Node, insert

#: Bytes of a turn's id; the last four are the length of its text in code points.
WIDTH = 16
#: A run ends after so many bytes of keys, or with its batch of rows.
RUN_BYTES = 1 << 20
#: Border nodes are broadcast up to this many, about 50 MB; more are joined by a shuffle.
BROADCAST_NODES = 1_000_000
NO_ENDS = hashlib.sha256().hexdigest()

#: Nodes within a run have ``ends_sha256``, and ``parent`` instead of parent_conv_id if their parent is on the border. Border
#: nodes have ``digest``, those of their ancestors 1, 2, 4, ... turns above, the length of their last text, and ``ends``, the
#: ids of the run's conversations that end there.
FOUND = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, parent binary, digest binary, above array<binary>, length long, ends string")
ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}.get(kind, pa.list_(pa.binary())))
                   for name, kind in map(str.split, FOUND.split(", "))])
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the ids of each conversation's turns, in hexadecimal, by turn number, nulls first.

    Turns of equal number go by role, then text. Texts stay where they are but for their first 64 characters.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    ident = F.concat(F.substring(digest, 1, 2 * (WIDTH - 4)), F.lpad(F.hex(F.length(text)), 8, "0"))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("text"), ident.alias("id"))
    return conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn))["id"].alias("turns"))


def with_shared_beginnings(turns: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """Let the conversations of a hundred begin alike, as with a common system prompt and examples.

    Conversation c takes the first h turns of the first one of its ``group``, then its own after its first h; h, up to
    ``most``, is the remainder of a checksum of c.
    """
    c = F.col("conv_id")
    h = (F.crc32(c.cast("string")) % (most + 1)).cast("int")
    heads = turns.where(c % group == 0).select(c.alias("head_id"), F.slice("turns", 1, most).alias("head"))
    head = F.coalesce(F.slice("head", F.lit(1), h), F.array().cast("array<string>"))
    own = F.slice("turns", h + 1, F.size("turns"))
    return turns.join(heads, F.col("head_id") == c - F.pmod(c, F.lit(group)), "left").select("conv_id", F.concat(head, own).alias("turns"))


@dataclass(slots=True)
class _Span:
    """A node of the radix tree and its sums; those of a span on the border leave out border nodes."""

    node: Node
    above: _Span | None
    borders: list[tuple[bytes, list[bytes]]]
    first: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0

    @property
    def depths(self) -> range:
        """Depths in turns at which whole turns end on the way from the node above, deepest first."""
        return range(self.node.end // WIDTH, self.node.start // WIDTH if self.above else -1, -1)

    def saving(self, depth: int) -> int:
        return (self.members - 1) * self.length(depth)

    def length(self, depth: int) -> int:
        return int.from_bytes(self.node.key[max(0, depth * WIDTH - 4):depth * WIDTH], "big")


def _digests(key: bytes) -> list[bytes]:
    """A digest for each beginning of whole turns, the empty one first."""
    whole, found = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(key) + 1, WIDTH):
        found.append(whole.digest())
        whole.update(key[at:at + WIDTH])
    return found


def _spans(keys: list[bytes], ids: list[int]) -> list[_Span]:
    """All nodes of a run's tree with their sums, parents first."""
    root = Node(b"", 0, 0)
    for key, value in zip(keys, ids):
        insert(root, key, value)
    spans = [_Span(root, None, [(key, _digests(key)) for key in (keys[0], keys[-1])])]
    for span in spans:
        for node in span.node.branches:
            spans.append(_Span(node, span, [b for b in span.borders if b[0][node.start:node.start + 1] == node.key[node.start:node.start + 1]]))
    for span in reversed(spans):
        span.members += len(span.node.values)
        span.first = min([*span.node.values, *([] if span.first is None else [span.first])])
        leaves, saved, tops = span.leaves, span.saved, span.children
        if not span.borders:
            leaves = span.leaves = leaves or 1
            saved += sum(map(span.saving, span.depths))
        if span.depths:
            tops = 0 if span.borders else 1
        if above := span.above:
            above.first = span.first if above.first is None else min(above.first, span.first)
            above.members += span.members
            above.children += tops
            above.leaves += leaves
            above.saved += saved
    return spans


def run_nodes(keys: list[bytes], ids: list[int]) -> Iterator[tuple]:
    """Rows of FOUND for a run of sorted keys; the ids of equal keys ascend."""
    for span in _spans(keys, ids):
        over = span.above
        while over and not over.depths:
            over = over.above
        ends, children, saved = ",".join(map(str, span.node.values)), span.children, span.saved
        for depth in span.depths:
            if depth * WIDTH < span.node.end:
                ends = ""
            if span.borders:
                digests = span.borders[0][1]
                above = [digests[depth - (1 << k)] for k in range(depth.bit_length())]
                yield (span.first, depth, None, span.members, children, span.leaves, saved, None, None, digests[depth], above, span.length(depth), ends or None)
                children = 0
                continue
            saved += span.saving(depth)
            top = depth == span.depths[-1]
            parent = over.borders[0][1][depth - 1] if top and over.borders else None
            yield (span.first, depth, None if parent else over.first if top else span.first, span.members, children, span.leaves, saved,
                   hashlib.sha256(ends.encode()).hexdigest(), parent, None, None, None, None)
            children = 1


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[int]]]:
    keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
    first = size = 0
    for i, key in enumerate(keys, 1):
        size += len(key)
        if size >= RUN_BYTES or i == len(keys):
            yield keys[first:i], ids[first:i]
            first, size = i, 0


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, ids in _runs(batch):
            rows = run_nodes(keys, ids)
            while part := list(islice(rows, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), ARROW)], schema=ARROW)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per digest over its pieces, which come one after another, joined by commas."""
    digest, whole = None, None
    row = lambda: pa.RecordBatch.from_pydict({"digest": pa.array([digest], pa.binary()), "ends_sha256": [whole.hexdigest()]})
    for batch in batches:
        for key, ends in zip(batch.column("digest").to_pylist(), batch.column("ends").to_pylist()):
            if key == digest:
                whole.update(b"," + ends.encode())
                continue
            if whole:
                yield row()
            digest, whole = key, hashlib.sha256(ends.encode())
    if whole:
        yield row()


def _merged_borders(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """(digest, NODE columns) of the border nodes of all runs."""
    both = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = stored(spark, parts.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("above").alias("above"), F.max("length").alias("length"),
        *[F.sum(c).alias(c) for c in both]), "border-nodes")
    below = merged.groupBy(F.get("above", F.lit(0)).alias("digest")).agg(F.count("*").alias("more"))
    nodes = merged.join(below, "digest", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What border nodes themselves add, first alone, then with all those less than 1, 2, 4, ... turns below.
    nodes = nodes.withColumns({"leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("length")})
    for k in range(merged.agg(F.max(F.size("above"))).first()[0] or 0):
        nodes = stored(spark, nodes, "border-sums")
        more = nodes.where(F.size("above") > k).groupBy(F.col("above")[k].alias("digest")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        nodes = nodes.join(more, "digest", "left").withColumns({
            "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved")
    # Ids of one node are hashed in order, piece by piece, so they are never all in memory.
    ends = (parts.where("ends is not null").select("digest", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
            .repartition("digest").sortWithinPartitions("digest", "first").mapInArrow(_hashed, "digest binary, ends_sha256 string"))
    parents = merged.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(ends, "digest", "left").join(parents, F.get("above", F.lit(0)) == F.col("parent"), "left")
            .withColumns({"n_leaves": F.col("n_leaves") + F.col("leaves"), "saved_tokens": F.col("saved_tokens") + F.col("saved"),
                          "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))}).select("digest", *NODE))


def prefix_trie(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations: (conv_id, turns), as from ``ordered_turns`` -> NODE columns.

    A node is a distinct sequence of first ``depth`` turns. ``conv_id`` is the smallest conversation that begins with it and
    ``n_convs`` how many do; ``n_leaves`` and ``saved_tokens`` cover the node and all below it, the latter counting a text
    once less than it is met. ``ends_sha256`` is a digest of the conversations that have no further turn.

    Conversations without turns end at the root, which has depth 0 and no parent. Repeated texts and roles are different
    turns unless both are equal. No conversations give an empty result, without a root.
    """
    keys = turns.select("conv_id", F.unhex(F.array_join("turns", "")).alias("key"))
    found = stored(spark, keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_found, FOUND), "run-nodes")
    borders = stored(spark, _merged_borders(spark, found.where("digest is not null")), "borders")
    within = found.where("digest is null and parent is null").select(*NODE)
    heads = borders.select(F.col("digest").alias("head"), F.col("conv_id").alias("head_id"))
    heads = F.broadcast(heads) if borders.count() <= BROADCAST_NODES else heads
    below = found.where("parent is not null").join(heads, F.col("parent") == F.col("head")).withColumn("parent_conv_id", F.col("head_id"))
    return within.union(below.select(*NODE)).union(borders.select(*NODE))
