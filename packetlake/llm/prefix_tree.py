"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

A turn's role and text are named by a turn id of 16 bytes, so a conversation is a row of
fixed-width ids.  Conversations are range-partitioned in the order of these rows.  Each
task holds its range in an adaptive radix tree over the bytes: nodes change their layout as
they get more children, and bytes without a branch are kept as one path.  Only depths that
are whole turns become nodes of the result.

A node lies in one task unless it is a beginning of the task's first or last conversation.
Those few are merged across tasks, less what neighbouring tasks count twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packetlake.session import materialize

#: Bytes in a turn id.
WIDTH = 16
#: Turns held by one task, about.
TASK_TURNS = 500_000
#: Conversations in one piece of a list that is hashed across tasks.
PIECE = 1000

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = pa.schema([("id", pa.binary()), ("parent", pa.binary()), *((x, pa.int64()) for x in ("depth", "conv", "parent_conv", *COUNTS)),
                   ("ends", pa.string()), ("split", pa.bool_())])
EDGES = pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("last_words", pa.list_(pa.int32()))])
TYPES = {pa.binary(): "binary", pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string", pa.bool_(): "boolean", pa.list_(pa.int32()): "array<int>"}


class Branches:
    """The children of a radix tree node by their first byte.

    Up to 16 children are searched in a list of bytes, up to 48 are found through a table of
    256 places, and more have a place for each byte.
    """
    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def _place(self, byte: int) -> int:
        """A child's place in ``nodes``, or -1."""
        if self.keys is None:
            return byte if self.nodes[byte] else -1
        return self.keys[byte] - 1 if len(self.keys) == 256 else self.keys.find(byte)

    def get(self, byte: int) -> Node | None:
        place = self._place(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        place = self._place(byte)
        if place < 0:
            self._widen()
            place = len(self.nodes)
            if self.keys is None:
                place = byte
            elif len(self.keys) == 256:
                self.keys[byte] = place + 1
            else:
                self.keys.append(byte)
        self.nodes[place:place + 1] = [node]

    def _widen(self) -> None:
        """Changes the layout if the present one is full."""
        if len(self.nodes) == 16:
            places = bytearray(256)
            for place, byte in enumerate(self.keys, 1):
                places[byte] = place
            self.keys = places
        elif len(self.nodes) == 48:
            self.nodes, self.keys = [self.get(x) for x in range(256)], None

    def __iter__(self) -> Iterator[Node]:
        return filter(None, self.nodes)


class Node:
    """Bytes without a branch, the conversations that end after them, and what follows."""
    __slots__ = ("path", "ends", "branches", "words")

    def __init__(self, path: bytes, words: list[int]):
        self.path, self.ends, self.branches, self.words = path, [], Branches(), words


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def insert(root: Node, key: bytes, conv: int, words: list[int]) -> None:
    """Adds a conversation; ``words`` has the number of words of each of its turns."""
    node, at = root, 0
    while at < len(key):
        child = node.branches.get(key[at])
        if child is None:
            child = Node(key[at:], words)
            node.branches.put(key[at], child)
        elif not key.startswith(child.path, at):
            same = _shared(child.path, key[at:at + len(child.path)])
            upper = Node(child.path[:same], child.words)
            child.path = child.path[same:]
            upper.branches.put(child.path[0], child)
            node.branches.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.path)
    node.ends.append(conv)


def node_ids(key: bytes) -> list[bytes]:
    """The ids of the nodes that a conversation passes, from the root on."""
    state = blake2b(digest_size=WIDTH)
    found = [state.digest()]
    for at in range(0, len(key), WIDTH):
        state.update(key[at:at + WIDTH])
        found.append(state.digest())
    return found


def turn_nodes(root: Node) -> list[dict]:
    """A row per depth of whole turns, parents first, with all counts over the tree's own conversations."""
    found: list[dict] = []

    def add(state: blake2b, above: int | None, words: int) -> int:
        found.append({"id": state.digest(), "above": above, "depth": 0 if above is None else found[above]["depth"] + 1, "words": words,
                      "ends": [], "conv": None, **dict.fromkeys(COUNTS, 0)})
        return len(found) - 1

    start = blake2b(digest_size=WIDTH)
    stack = [(root, add(start, None, 0), b"", start)]
    while stack:
        node, above, rest, state = stack.pop()
        path, state = rest + node.path, state.copy()
        whole = len(path) // WIDTH * WIDTH
        for at in range(0, whole, WIDTH):
            state.update(path[at:at + WIDTH])
            above = add(state, above, node.words[found[above]["depth"]])
        found[above]["ends"] += node.ends
        stack += [(x, above, path[whole:], state) for x in node.branches]
    for row in reversed(found):
        row["ends"].sort()
        row["n_convs"] += len(row["ends"])
        row["conv"] = min(x for x in (row["conv"], *row["ends"][:1]) if x is not None)
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if row["above"] is not None:
            parent = found[row["above"]]
            parent["conv"] = row["conv"] if parent["conv"] is None else min(parent["conv"], row["conv"])
            parent["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += row[name]
    return found


def _listed(convs: list[int]) -> str:
    return ",".join(map(str, convs))


def _task_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of conversations, then its first and last one and the lists of those that end there."""
    root, first, last = Node(b"", []), None, None
    for batch in batches:
        for conv, ids, words in zip(*(x.to_pylist() for x in batch.columns)):
            key = b"".join(ids)
            insert(root, key, conv, words)
            first = key if first is None else min(first, key)
            last = (key, words) if last is None or key > last[0] else last
    if first is None:
        return
    schema = pa.schema([*NODES, *EDGES])
    part, ends = TaskContext.get().partitionId(), {node_ids(x)[-1] for x in (first, last[0])}
    split = {*node_ids(first), *node_ids(last[0])}
    found = turn_nodes(root)
    edges = [{"part": part, "first": first, "last": last[0], "last_words": last[1]}]
    for row in found:
        parent = {} if row["above"] is None else found[row["above"]]
        convs = row["ends"]
        row |= {"parent": parent.get("id"), "parent_conv": parent.get("conv"), "split": row["id"] in split, "ends": None}
        if row["id"] in ends:
            edges += [{"id": row["id"], "part": part, "piece": i, "ends": _listed(convs[i:i + PIECE])} for i in range(0, len(convs), PIECE)]
        elif convs:
            row["ends"] = sha256(_listed(convs).encode()).hexdigest()
    for rows in (found, edges):
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[at:at + 10_000], schema)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring tasks count twice in the nodes they share, as counts to add."""
    for batch in batches:
        rows = []
        for last, words, following in zip(*(x.to_pylist() for x in batch.columns)):
            shared, saved = _shared(last, following) // WIDTH, 0
            ids = node_ids(last[:shared * WIDTH])
            for depth in range(shared, -1, -1):
                saved += words[depth - 1] if depth else 0
                rows.append({"id": ids[depth], "split": True, "n_convs": 0, "n_children": -(depth < shared), "saved_tokens": saved,
                             "n_leaves": -(shared * WIDTH == len(last))})
        yield pa.RecordBatch.from_pylist(rows, NODES)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's list of conversations, whose pieces come one after the other."""
    pieces = (x for batch in batches for x in zip(*(y.to_pylist() for y in batch.columns)))
    for node, own in groupby(pieces, lambda x: x[0]):
        state, comma = sha256(), b""
        for _, text in own:
            state.update(comma + text.encode())
            comma = b","
        yield pa.RecordBatch.from_pydict({"id": [node], "listed": [state.hexdigest()]}, pa.schema([("id", pa.binary()), ("listed", pa.string())]))


def _ddl(*schemas: pa.Schema) -> str:
    return ", ".join(f"{x.name} {TYPES[x.type]}" for schema in schemas for x in schema)


def _turn_rows(turns: DataFrame, conversations: DataFrame | None, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, ids, words): per conversation, the turn ids and numbers of words in the order of turns."""
    own, said = (F.coalesce(F.col(x), F.lit("")) for x in (role, text))
    name = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(own), own, said).cast("binary"), 256), 1, 2 * WIDTH))
    words = F.size(F.array_remove(F.split(said, r"[ \t-\r]+"), ""))
    rows = turns.select(F.col(key).cast("bigint").alias("conv"), F.struct(F.col(turn).alias("turn"), name.alias("id"), words.alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("bigint").alias("conv")), allowMissingColumns=True)
    held = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return held.select("conv", F.col("t.id").alias("ids"), F.col("t.words").alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """A row per distinct beginning of conversations, the empty one included.

    A conversation is the rows of ``turns`` with one whole number ``key``, ordered by ``turn``,
    nulls first; equal turns come in a fixed but arbitrary order, and repeated rows count.
    Null roles and texts are empty, and rows without a key are no conversation.
    ``conversations`` may list further keys, whose conversations have no turns.

    - ``key``: the least conversation that begins so; ``depth``: the number of turns;
      ``parent_`` + ``key``: the ``key`` of the beginning one turn shorter
    - n_convs: conversations that begin so; n_children: beginnings one turn longer
    - n_leaves: longest beginnings among those that begin so; saved_tokens: words that need not
      be read again if each beginning is read once, this one and longer ones
    - ends_sha256: SHA-256 of the conversations that end here, rising and joined by commas

    A task holds about ``TASK_TURNS`` turns, without their texts, and at least one whole
    conversation: about 20 bytes for each of its turns.  No conversations give no rows.
    """
    spark = turns.sparkSession
    rows = materialize(_turn_rows(turns, conversations, key, turn, role, text), "prefix_tree")
    number = rows.agg(F.sum(F.size("ids"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), number // TASK_TURNS)
    trees = materialize(rows.repartitionByRange(parts, "ids", "conv").mapInArrow(_task_tree, _ddl(NODES, EDGES)), "prefix_tree")
    nodes = trees.where("depth is not null").select(NODES.names)
    # One row per task.
    edges = trees.where("first is not null").select("last", "last_words", F.lead("first").over(Window.orderBy("part")).alias("following"))
    twice = edges.where("following is not null").mapInArrow(_counted_twice, _ddl(NODES))
    pieces = trees.where("piece is not null").repartition("id").sortWithinPartitions("id", "part", "piece").select("id", "ends")
    merged = nodes.where("split").unionByName(twice).groupBy("id").agg(
        *(F.min(x).alias(x) for x in ("parent", "depth", "conv", "parent_conv")), *(F.sum(x).alias(x) for x in COUNTS), F.max("ends").alias("ends"))
    listed = merged.join(pieces.mapInArrow(_hashed, "id binary, listed string"), "id", "left").withColumn("ends", F.coalesce("listed", "ends"))
    shared = materialize(listed.drop("listed"), "prefix_tree")
    parents = shared.select(F.col("id").alias("parent"), F.col("conv").alias("known"))
    every = nodes.where("not split").drop("split").unionByName(shared).join(parents, "parent", "left")
    return every.select(F.col("conv").alias(key), "depth", F.coalesce("known", "parent_conv").alias(f"parent_{key}"), *COUNTS,
                        F.coalesce("ends", F.lit(sha256().hexdigest())).alias("ends_sha256"))
