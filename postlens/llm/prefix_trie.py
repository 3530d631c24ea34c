"""The trie of the beginnings that conversations share.

A turn becomes a 16-byte id, and a conversation the string of its turns' ids.
The different strings are dealt to tasks in their order; each task builds an
adaptive radix tree, in which only depths where a whole turn ends are nodes of
the trie.  Nodes on the way to a task's first or last string may go on in
another task, so those few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postlens.llm.radix_tree import Node, deepest_first, insert, way
from postlens.llm.tables import stored

WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
BATCH = 10_000
NO_MEMBER = hashlib.sha256().hexdigest()

STRINGS = {"key": pa.binary(), "first": pa.int64(), "members": pa.int64(), "words": pa.list_(pa.int64()), "ends": pa.string()}
#: ``name`` and ``parent`` are set for nodes that other tasks may hold too; ``words`` counts those of the last turn.
NODES = {"name": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "words": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
         "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends": pa.string()}
TYPES = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}


def _ddl(columns: dict) -> str:
    return ", ".join(f"{name} {TYPES[kind]}" for name, kind in columns.items())


def _batches(rows: Iterator[tuple], columns: dict) -> Iterator[pa.RecordBatch]:
    held = []
    cut = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), columns.values())], names=list(columns))
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield cut()
            held = []
    if held:
        yield cut()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in range(0, len(batch), BATCH):
            yield from zip(*(c.to_pylist() for c in batch.slice(part, BATCH).columns))


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string, from rows ``key, id, words`` in order; ids are hashed as they pass."""
    def strings():
        now = None
        for key, member, words in _rows(batches):
            if now and now[0] == key:
                now[2] += 1
                digest.update(b",%d" % member)
                continue
            if now:
                yield (*now, digest.hexdigest())
            now, digest = [key, member, 1, words], hashlib.sha256(b"%d" % member)
        if now:
            yield (*now, digest.hexdigest())
    yield from _batches(strings(), STRINGS)


def _beginnings(key: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2 ... turns of ``key``."""
    running, out = hashlib.sha256(), [b""]
    for at in range(0, len(key), WIDTH):
        running.update(key[at:at + WIDTH])
        out.append(running.digest())
    return out


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of one task's strings, which come in order."""
    def nodes():
        root, first, last = Node(b""), None, None
        for last, *value in _rows(batches):
            first = last if first is None else first
            insert(root, last, value)
        if last is None:
            return
        names = {id(node): found for key in (first, last) for found in [_beginnings(key)] for node in way(root, key)}
        below = {}  # by node: smallest member, members, leaves and saved tokens, words of some member's turns, nodes without a parent yet
        for node, length in deepest_first(root):
            conv, members, leaves, saved, words, loose = None, 0, 0, 0, None, []
            for c in node.branches():
                low, n, k, s, words, more = below.pop(id(c))
                conv, members, leaves, saved = low if conv is None else min(conv, low), members + n, leaves + k, saved + s
                loose += more
            ends = None
            if node.value:
                low, n, words, ends = node.value
                conv, members = low if conv is None else min(conv, low), members + n
            shared = names.get(id(node))
            above = length - len(node.path) if length else -1
            for at in range(length - length % WIDTH, above, -WIDTH):
                depth = at // WIDTH
                name = shared and shared[depth]
                for child in loose:
                    yield (child[0], name, *child[2:5], None if shared else conv, *child[6:])
                own = words[depth - 1] if depth else 0
                children = sum(child[0] is None for child in loose)
                if not shared:
                    leaves, saved = leaves or 1, saved + (members - 1) * own
                loose = [(name, None, depth, own, conv, None, members, children, leaves, saved, ends)]
                ends = None
                if shared:  # counted when the shared nodes are put together
                    leaves = saved = 0
            below[id(node)] = conv, members, leaves, saved, words, loose
        yield from loose
    yield from _batches(nodes(), NODES)


def _completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared nodes with what the shared nodes below them add; the deepest come first."""
    def nodes():
        below = {}
        for name, parent, depth, words, conv, _, members, children, leaves, saved, ends in _rows(batches):
            more = below.pop(name, (0, 0, 0))
            children, leaves, saved = children + more[0], leaves + more[1], saved + more[2] + (members - 1) * words
            leaves = leaves if children else 1
            if parent is not None:
                beside = below.get(parent, (0, 0, 0))
                below[parent] = beside[0] + 1, beside[1] + leaves, beside[2] + saved
            yield name, parent, depth, words, conv, None, members, children, leaves, saved, ends
    yield from _batches(nodes(), NODES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row for every different beginning (roles and texts of the first ``depth`` turns) of a conversation.

    ``conv_id`` is the smallest conversation that begins so and, with
    ``depth``, names the node; ``parent_conv_id`` is that of the beginning one
    turn shorter.  ``n_convs`` counts the conversations that begin so,
    ``n_children`` the different next turns, ``n_leaves`` the nodes of the
    subtree that nothing follows, and ``saved_tokens`` the words of the
    subtree's turns that need not be computed again when conversations share
    them.  ``ends_sha256`` is the SHA-256 of the ascending, comma-joined ids of
    the conversations that end here.

    The keys are whole numbers; rows without one are left out.  Turns are
    ordered by number, null first; turns with equal numbers are all kept, in
    the order of role and then of the text's digest.  Null roles and texts
    count as empty.  ``conversations`` may name, in the column ``key``,
    conversations without any turn, which end at the root.  Empty tables give
    no row; other columns are ignored.  Texts never leave the task that reads
    them; of one conversation 16 bytes and a word count for each turn meet in
    one task, and of equal conversations their ids pass through one.
    """
    speaker, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.octet_length(speaker).cast("string"), F.lit(" "), speaker, said).cast("binary"), 256)
    rows = turns.select(F.col(key).cast("long").alias("id"), F.struct(
        F.col(turn).alias("turn"), speaker.alias("role"), F.unhex(F.substring(digest, 1, 2 * WIDTH)).alias("name"),
        F.regexp_count(said, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("id")), allowMissingColumns=True)
    whole = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select(F.unhex(F.array_join(F.transform("said.name", F.hex), "")).alias("key"), "id", F.col("said.words").alias("words"))
    strings = whole.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_different, _ddl(STRINGS))
    strings = stored(strings, "conversation-strings")

    found = stored(strings.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_nodes, _ddl(NODES)), "trie-nodes")
    # Two nodes at most for each task and depth.
    shared = found.where("name is not null").groupBy("name").agg(
        *[f(c).alias(c) for c, f in {"parent": F.max, "depth": F.max, "words": F.max, "conv_id": F.min, "parent_conv_id": F.max, "n_convs": F.sum,
                                     "n_children": F.sum, "n_leaves": F.sum, "saved_tokens": F.sum, "ends": F.max}.items()])
    shared = shared.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_completed, _ddl(NODES))
    shared = stored(shared, "shared-nodes")
    named = shared.select(F.col("name").alias("parent"), F.col("conv_id").alias("above"))
    inner = found.where("name is null and parent is null").withColumn("above", F.lit(None).cast("long"))
    outer = found.where("name is null and parent is not null").unionByName(shared).join(named, "parent", "left")
    return inner.unionByName(outer).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends", F.lit(NO_MEMBER)).alias("ends_sha256"))
