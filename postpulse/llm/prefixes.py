"""A prefix tree over conversations: what they share from the start.

Conversations that begin with the same turns share work, such as cached model
state. Each distinct sequence of first turns is a node, and the tree says how
many conversations go through it, how it branches and what sharing saves.

Turns are reduced to short keys first, and conversations are sorted by their
keys in descending order, so that longer ones come before their own prefixes.
Runs of that order go to shards, whatever their prefix, and each shard builds
double-array tries: turn keys get dense ids, and the child of node ``s`` by id
``c`` lies at ``BASE[s] + c``, where ``CHECK`` names ``s``. Only the nodes along
the edges of such a run can continue in the next; their figures are sums and
minima, and merge in one more pass over these few rows. A run also sees the
last conversation before it, and so knows which of its nodes are new; each
distinct node counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.llm.arrow import map_batches
from postpulse.session import materialize

KEY_BYTES = 16
FREE, NOBODY = -2, np.iinfo(np.int64).max
NODES = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string, first_end long, key binary, parent_key binary")


class DoubleArray:
    """A static trie in two arrays, built from sorted sequences of dense ids.

    ``codes`` holds all sequences in a row and ``lengths`` their sizes; equal
    prefixes must be neighbours. ``levels`` lists, per depth, the slots of the
    nodes and where in the input each one's sequences start.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -1, np.int64)
        self.free = 1
        starts = np.cumsum(lengths) - lengths
        rows, at = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        self.levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(lengths)]))]
        depth = 0
        while (alive := lengths[rows] > depth).any():
            rows, at = rows[alive], at[alive]
            ids = codes[starts[rows] + depth]
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (ids[1:] != ids[:-1])]))
            slots = self._pack(at[new], ids[new])
            sizes = np.diff([*new, len(rows)])
            self.levels.append((slots, rows[new], sizes))
            at, depth = np.repeat(slots, sizes), depth + 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _pack(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Place the children of one level; returns their slots."""
        edges = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff([*edges, len(parents)])
        slots = np.empty(len(ids), np.int64)
        for edge, size in sorted(zip(edges[sizes > 1].tolist(), sizes[sizes > 1].tolist()), key=lambda x: -x[1]):
            place = self._fit(np.sort(ids[edge:edge + size]))
            slots[edge:edge + size] = place + ids[edge:edge + size]
            self.base[parents[edge]] = place
            self.check[slots[edge:edge + size]] = parents[edge]
        single = edges[sizes == 1]
        if len(single):
            # An only child fits into any gap.
            gaps = self._gaps(len(single))
            slots[single] = gaps
            self.base[parents[single]] = gaps - ids[single]
            self.check[gaps] = parents[single]
            self.free = int(gaps[-1]) + 1
        return slots

    def _gaps(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        width = 2 * count + 64
        while True:
            self._grow(self.free + width)
            gaps = np.flatnonzero(self.check[self.free:self.free + width] == FREE)
            if len(gaps) >= count:
                return self.free + gaps[:count]
            width *= 2

    def _fit(self, ids: np.ndarray) -> int:
        """The first base at which slots for all ``ids`` are free."""
        span, width = int(ids[-1]), max(1, 4096 // len(ids))
        self.free = int(self._gaps(1)[0])
        place = self.free - int(ids[0])
        while True:
            self._grow(place + width + span + 1)
            tried = place + np.arange(width)
            fits = (self.check[tried[:, None] + ids] == FREE).all(axis=1)
            if fits.any():
                return int(tried[fits.argmax()])
            place += width

    def find(self, ids: list[int]) -> int:
        """The slot of the node that ``ids`` lead to, or -1."""
        node = 0
        for code in ids:
            slot = int(self.base[node]) + code
            if not 0 < slot < len(self.check) or self.check[slot] != node:
                return -1
            node = slot
        return node


def turn_key(role: Column, text: Column) -> Column:
    """A turn as 24 bytes: a digest of role and text, then the text's words."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    words = F.size(F.array_remove(F.split(text, "[ \t-\r]+"), ""))
    digest = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    return F.concat(F.substring(digest, 1, KEY_BYTES), F.unhex(F.lpad(F.hex(words), 16, "0")))


def _prefix_keys(path: list[bytes]) -> Iterator[bytes]:
    """A digest of every prefix of ``path``, the empty one first."""
    digest = hashlib.sha256()
    yield digest.digest()[:KEY_BYTES]
    for turn in path:
        digest.update(turn)
        yield digest.copy().digest()[:KEY_BYTES]


def tree_nodes(paths: pa.ListArray, convs: np.ndarray, seen: bool) -> list:
    """Columns of ``NODES`` for a run of conversations in descending order of
    their turn keys, then ascending by id. With ``seen`` the first row only
    shows where the conversations before this run ended.

    Nodes on the run's edges have a key, and their ending ids as text: they are
    ready to merge. All others are complete and have a digest of that text.
    """
    known = paths.flatten().dictionary_encode()
    codes = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    words_of = np.array([int.from_bytes(key[KEY_BYTES:]) for key in known.dictionary.to_pylist()], np.int64)
    lengths = paths.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts, last = np.cumsum(lengths) - lengths, len(lengths) - 1
    convs = np.append(convs, NOBODY)
    if seen:
        convs[0] = NOBODY
    tree = DoubleArray(codes, lengths)

    n_convs, children, leaves, saved, smallest = np.zeros((5, len(tree.check)), np.int64)
    keys = np.full(len(tree.check), None, object)
    edges = {row: _prefix_keys(paths[row].as_py()) for row in ([0, last] if seen else [last])}
    ends_at = np.zeros(last + 1, np.int64)
    for depth, (slots, first, sizes) in enumerate(tree.levels):
        old = (first == 0) & seen
        n_convs[slots] = sizes - old
        smallest[slots] = np.minimum.reduceat(convs, np.stack([first, first + sizes], 1).ravel())[::2]
        leaves[slots] = ~old  # those with children are cleared below
        if depth:
            saved[slots] = (sizes - 1) * words_of[codes[starts[first] + depth - 1]]
            np.add.at(children, tree.check[slots], ~old)
        for row, prefixes in edges.items():
            if lengths[row] >= depth:
                keys[slots[0 if row == 0 else -1]] = next(prefixes)
        rows = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        ended = lengths[rows] == depth
        ends_at[rows[ended]] = np.repeat(slots, sizes)[ended]
    leaves[children > 0] = 0
    for slots, *_ in tree.levels[:0:-1]:
        np.add.at(leaves, tree.check[slots], leaves[slots])
        np.add.at(saved, tree.check[slots], saved[slots])

    ends = np.where(np.equal(keys, None), hashlib.sha256().hexdigest(), "").astype(object)
    runs = np.flatnonzero(np.diff(ends_at[seen:], prepend=-1)) + seen
    for a, b in zip(runs, [*runs[1:], last + 1]):
        ids, slot = ",".join(map(str, convs[a:b].tolist())), ends_at[a]
        ends[slot] = ids if keys[slot] is not None else hashlib.sha256(ids.encode()).hexdigest()
    first_end = np.full(len(ends), NOBODY)
    first_end[ends_at[runs]] = convs[runs]

    depths = np.repeat(np.arange(len(tree.levels)), [len(slots) for slots, *_ in tree.levels])
    slots = np.concatenate([slots for slots, *_ in tree.levels])
    real = n_convs[slots] > 0
    depths, slots = depths[real], slots[real]
    above = np.maximum(tree.check[slots], 0)
    return [depths, smallest[slots], smallest[above], n_convs[slots], children[slots], leaves[slots], saved[slots],
            ends[slots], first_end[slots], keys[slots], np.where(depths > 0, keys[above], None)]


def _trees(batches: Iterator[pa.RecordBatch], limit: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Trees over a partition's sorted conversations (shard, path, conv_id),
    about ``limit`` turns at a time."""
    before, held, turns = None, [], 0

    def build():
        nonlocal before
        rows = pa.Table.from_batches(held).combine_chunks()
        shards = rows["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(cuts, cuts[1:]):
            part = rows.slice(a, b - a)
            if before is not None and before["shard"][0] == part["shard"][0]:
                part = pa.concat_tables([before, part])
                seen = True
            else:
                seen = part["conv_id"][0].as_py() is None
            before = part.slice(len(part) - 1)
            paths = part["path"].combine_chunks()
            convs = part["conv_id"].combine_chunks().fill_null(0).to_numpy(zero_copy_only=False).copy()
            columns = tree_nodes(paths, convs, seen)
            for at in range(0, len(columns[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column[at:at + (1 << 16)], field.type) for column, field in zip(columns, schema)], schema=schema)

    for batch in batches:
        held.append(batch)
        turns += len(batch) + len(batch["path"].flatten())
        if turns >= limit:
            yield from build()
            held, turns = [], 0
    if held:
        yield from build()


def _merged(batches: Iterator[list[list]]) -> Iterator[list[list]]:
    """One row per key of nodes that several runs share; ending ids stream
    through the digest, so a conversation may have any number of copies."""
    total, digest = None, None

    def row():
        ends = digest.hexdigest()
        return [[value] for value in (*total[:7], ends, *total[8:])]

    for columns in batches:
        for node in zip(*columns):
            ends = node[7].encode()
            if total is None or node[9] != total[9]:
                if total is not None:
                    yield row()
                total, digest, some = list(node), hashlib.sha256(ends), bool(ends)
                continue
            total[1] = min(total[1], node[1])
            for i in range(3, 7):
                total[i] += node[i]
            if ends:
                digest.update(b"," + ends if some else ends)
                some = True
    if total is not None:
        yield row()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, turns_at_once: int = 1 << 19) -> DataFrame:
    """All nodes of the prefix tree over ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal numbers keep a fixed order
    by content, and repeated rows are turns of their own. A null role or text
    counts as empty. Rows without a conv_id belong to no conversation and are
    left out. ``conversations`` may list further conv_ids, whose conversations
    count even without a turn. No conversations give no nodes.

    A node is named by its smallest member and its depth: the first ``depth``
    turns of conversation ``conv_id``. Columns: the parent's conv_id; n_convs,
    the conversations through the node; n_children; n_leaves, childless nodes
    in the subtree; saved_tokens, the words that need no second reading in the
    subtree if each node is read once; ends_sha256, a digest of the ids of
    conversations that end there, ascending, joined by commas.

    A task holds about ``turns_at_once`` turns, as keys of 24 bytes; only a
    single longer conversation takes more.
    """
    rows = turns.select("conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = materialize(rows.where("conv_id is not null").groupBy("conv_id")
                        .agg(F.sort_array(F.collect_list("turn"))["key"].alias("path")), "prefixes")
    runs = materialize(paths.repartitionByRange(F.desc("path"), F.asc("conv_id"))
                       .select(F.spark_partition_id().alias("shard"), "path", "conv_id"), "prefixes")
    # The last conversation of each shard goes to the next one too. One row per shard, so one task numbers them.
    marks = (runs.groupBy("shard").agg(F.min("path").alias("path"))
             .select("shard", F.lag("path").over(Window.orderBy("shard")).alias("path"), F.lit(None).cast("long").alias("conv_id"))
             .where("path is not null"))
    schema = to_arrow_schema(StructType.fromDDL(NODES))
    nodes = materialize(runs.withColumn("conv_id", F.col("conv_id").cast("long")).union(marks).repartition("shard")
                        .sortWithinPartitions("shard", F.desc("path"), F.asc_nulls_first("conv_id"))
                        .mapInArrow(lambda batches: _trees(batches, turns_at_once, schema), NODES), "prefixes")
    shared = materialize(map_batches(nodes.where("key is not null").repartition("key")
                                     .sortWithinPartitions("key", "first_end"), _merged, NODES), "prefixes")
    single = nodes.where("key is null")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = (single.where("parent_key is not null").union(shared.where("depth > 0")).join(parents, "parent_key")
             .withColumn("parent_conv_id", F.col("parent")).select(nodes.columns))
    top = shared.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (single.where("parent_key is null").union(below).union(top)
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.col("ends").alias("ends_sha256")))
