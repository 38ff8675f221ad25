"""Prefix trie of conversations: every distinct beginning of turns is a node.

The trie is a burst trie. A container holds the conversations below one node, each reduced to its path, the 16-byte ids
of its turns in order. While a container holds more than ``capacity`` different paths it bursts: the turns that all its
paths share become a trunk of nodes, and the next turn's id deals the paths to new containers. What is left is small;
containers are spread over tasks, sorted, and swept into nodes, with only one path of open nodes in memory.

Equal conversations count once in a container, however many there are. A conversation itself is held whole, at about 20
bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.tables import sent, stored

CAPACITY = 2_000
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of a turn's id in a path.
ID = 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence binary"
HEADS = "heads array<struct<conv_id: long, depth: long>>"


def _turn(role, text):
    """Id of a turn as 32 hexadecimal digits; the role's length keeps apart what belongs to role and text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path``, ``words`` of each turn, and ``sequence``, a hash that equal conversations share."""
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(
        "turn", _turn(F.col("role"), F.col("text")).alias("id"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("words")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        whole = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(whole, "conv_id", "left")
    path = F.unhex(F.array_join(F.coalesce("turns.id", F.array().cast("array<string>")), ""))
    paths = whole.select("conv_id", path.alias("path"), F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))
    return paths.withColumn("sequence", F.unhex(F.md5("path")))


@dataclass
class _Node:
    depth: int
    words: int
    conv_id: int | None = None
    n_convs: int = 0
    n_leaves: int = 0
    saved: int = 0
    sequence: bytes | None = None
    children: list = field(default_factory=list)

    def count(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the containers in a task, whose paths come in order.

    A node's row waits for its parent to close, as only then the parent's smallest member is known. The top
    node of a container keeps the container's ``heads``.
    """
    schema = pa.schema([*((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
                        ("sequence", pa.binary()), ("heads", pa.list_(pa.struct([("conv_id", pa.int64()), ("depth", pa.int64())])))])
    done, branch, before, heads = [], [], b"", []

    def close(depth: int) -> None:
        while branch and branch[-1].depth > depth:
            node = branch.pop()
            node.saved += (node.n_convs - 1) * node.words
            node.n_leaves = node.n_leaves or 1
            done.extend((*child[:2], node.conv_id, *child[3:]) for child in node.children)
            row = (node.conv_id, node.depth, None, node.n_convs, len(node.children), node.n_leaves, node.saved, node.sequence)
            if branch:
                parent = branch[-1]
                parent.count(node.conv_id, node.n_convs)
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
                parent.children.append((*row, None))
            else:
                done.append((*row[:2], heads[-1]["conv_id"] if heads else None, *row[3:], heads))

    def emitted() -> pa.RecordBatch:
        columns = [pa.array(column, kind.type) for column, kind in zip(zip(*done), schema)]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        for conv_id, n_convs, sequence, path, words, above in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "n_convs", "sequence", "path", "words", "heads"))):
            top = above[-1]["depth"] + 1 if above else 0
            shared = 0
            while shared < len(before) and before[shared : shared + ID] == path[shared : shared + ID]:
                shared += ID
            shared //= ID
            if not branch or shared < top:
                close(-1)
                shared = top - 1
            close(shared)
            heads, before = above, path
            branch.extend(_Node(depth, words[depth - 1] if depth else 0) for depth in range(shared + 1, len(words) + 1))
            branch[-1].sequence = sequence
            branch[-1].count(conv_id, n_convs)
            if len(done) > 20_000:
                yield emitted()
    close(-1)
    if done:
        yield emitted()


def _burst(live: DataFrame, big: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trunks of the containers in ``big``, and their paths dealt to new containers by the turn after the trunk."""
    hit = live.join(sent(big), "container")
    low, high, top = F.col("low.path"), F.col("high"), F.col("top")
    apart = F.filter(F.sequence(top + 1, F.floor(F.length(low) / ID).cast("int") + 1), lambda i: F.substring(low, i * ID - ID + 1, F.lit(ID)) != F.substring(high, i * ID - ID + 1, F.lit(ID)))
    trunks = hit.groupBy("container").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min(F.struct("path", "words", "sequence")).alias("low"), F.max("path").alias("high"),
        F.any_value("heads").alias("heads"), F.any_value("top").alias("top"))
    trunks = trunks.withColumn("bottom", apart[0] - 1)
    words = F.slice(F.concat(F.array(F.lit(0)), "low.words"), top + 1, F.col("bottom") - top + 1)
    trunks = stored(trunks.select("container", "conv_id", "n_convs", "heads", "top", "bottom", words.alias("words"), F.when(F.length(low) == F.col("bottom") * ID, F.col("low.sequence")).alias("sequence")), "trunks")
    head = sent(trunks.select("container", F.struct("conv_id", "bottom").cast("struct<conv_id: long, depth: long>").alias("head")))
    dealt = hit.join(head, "container").where(F.length("path") > F.col("head.depth") * ID)
    return trunks, _contained(dealt.withColumn("heads", F.concat("heads", F.array("head"))))


def _contained(rows: DataFrame) -> DataFrame:
    """Paths with the first turn below their last head (``top``) and the path up to there (``container``)."""
    rows = rows.withColumn("top", F.when(F.size("heads") > 0, F.element_at("heads", -1)["depth"].cast("int") + 1).otherwise(0))
    return rows.withColumn("container", F.substring("path", F.lit(1), F.col("top") * ID)).select("container", "top", "heads", "conv_id", "n_convs", "sequence", "path", "words")


def build_trie(paths: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The nodes of the trie of ``paths``, which comes stored from ``conversation_paths``.

    A node is named by the smallest ``conv_id`` that passes it and its ``depth``, the number of turns down to it; the
    root has depth 0 and no parent. ``n_convs`` counts the conversations that pass it, ``n_children`` and ``n_leaves`` the nodes
    just below it and the childless ones in its subtree (itself, if childless). ``saved_tokens`` sums over the subtree the words of a node's last turn, less one use: what
    need not be processed again if conversations share beginnings. ``sequence`` is that of the conversations that end at the node, null if none does.

    Null roles and texts count as empty, turns with a null number come first, and turns of one number are in a fixed order. Rows
    without a ``conv_id`` are left out; repeated rows are turns of their own. No conversations give no nodes.
    """
    first = paths.groupBy("sequence").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    live = paths.join(first.select("conv_id", "n_convs"), "conv_id").withColumn("heads", F.expr("cast(array() as array<struct<conv_id: long, depth: long>>)"))
    live, settled, trunks = stored(_contained(live), "containers"), [], []
    while True:
        big = stored(live.groupBy("container").count().where(F.col("count") > capacity).select("container"), "containers")
        if big.isEmpty():
            break
        settled.append(live.join(sent(big), "container", "left_anti"))
        trunk, live = _burst(live, big)
        live = stored(live, "containers")
        trunks.append(trunk)
    for rest in settled:
        live = live.unionByName(rest)
    swept = live.repartition("container").sortWithinPartitions("path").select("conv_id", "n_convs", "sequence", "path", "words", "heads").mapInArrow(_sweep, f"{NODE}, {HEADS}")
    if not trunks:
        return swept.drop("heads")
    swept = stored(swept, "nodes")
    trunk = trunks[0]
    for more in trunks[1:]:
        trunk = trunk.unionByName(more)
    return swept.drop("heads").unionByName(_trunk_nodes(trunk, swept))


def _trunk_nodes(trunks: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes along the trunks, with the sums of all that lies below them."""
    own = (F.col("n_convs") - 1) * F.aggregate("words", F.lit(0).cast("long"), lambda total, words: total + words)
    below = swept.where(F.size("heads") > 0).select("heads", "n_leaves", "saved_tokens").union(trunks.select("heads", F.lit(0), own))
    below = below.select(F.size("heads").alias("heads_above"), "n_leaves", "saved_tokens", F.posexplode("heads").alias("at", "head"))
    below = below.groupBy(F.col("head.conv_id").alias("conv_id"), F.col("head.depth").alias("bottom")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"), F.count_if(F.col("at") == F.col("heads_above") - 1).alias("n_children"))
    nodes = trunks.join(below, ["conv_id", "bottom"]).select("*", F.posexplode("words").alias("at", "turn_words"))
    depth = F.col("top") + F.col("at")
    inner = depth < F.col("bottom")
    downwards = Window.partitionBy("conv_id", "bottom").orderBy(F.desc("at"))
    saved = F.col("saved") + (F.col("n_convs") - 1) * F.sum("turn_words").over(downwards)
    parent = F.when(F.col("at") > 0, F.col("conv_id")).when(F.size("heads") > 0, F.element_at("heads", -1)["conv_id"])
    return nodes.select("conv_id", depth.cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs", F.when(inner, 1).otherwise(F.col("n_children")).alias("n_children"),
                        "n_leaves", saved.alias("saved_tokens"), F.when(~inner, F.col("sequence")).alias("sequence"))
