"""Packing of token sequences of known lengths into as few rows as possible.

Best-fit decreasing: longest first, each piece goes to the open bin it leaves
fullest. Pieces of one length are interchangeable, and so are bins with the
same room left, so the rule runs over the count of pieces per length, of which
there are at most ``capacity``, and places whole groups at a time. The outcome
is that of the rule applied to all pieces of the corpus in one pass, while the
driver sees a table whose size the data can't change. Each piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns
from postpulse.llm.tokens import encoder
from postpulse.session import materialize


class Room:
    """Open bins by the room they have left, under a segment tree that finds
    the least sufficient room in logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` bins numbered from ``first``."""
        if room and count:
            self.bins[room].append((first, count))
            self._change(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._change(room, -1)
        return self.bins[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.size + room
        while node:
            self.open[node] += by
            node >>= 1

    def least(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that an open bin has."""
        node = self.size + length
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing of ``counts[length]`` pieces per length.

    Rows (length, rank, bin, per_bin, offset): the pieces of ``length`` from
    ``rank`` on go to the bins from ``bin`` on, ``per_bin`` to each, starting
    at ``offset``. Ordered by length and rank.
    """
    room, bins, rows = Room(capacity), 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = room.least(length)
            if free is None:
                free, need = capacity, -(-left // (capacity // length))
                room.add(free, bins, need)
                bins += need
            first, count = room.take(free)
            each = min(free // length, left)
            used = min(count, left // each)
            rows.append((length, rank, first, each, capacity - free))
            room.add(free, first + used, count - used)
            room.add(free - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more
    than ``capacity``, and its pieces lie side by side from offset 0.

    Lengths must be from 1 to ``capacity``. Columns of the same names are
    replaced. Equal rows are placed one by one.
    """
    kept = [column for column in pieces.columns if column not in ("sequence_id", "offset")]
    # Written once, so that every later read sees each row in the same part.
    parts = materialize(pieces.select(F.struct(*kept).alias("piece"), F.col(length_col).cast("long").alias("length"),
                                      F.spark_partition_id().alias("part"),
                                      F.monotonically_increasing_id().alias("row")), "packing")
    sizes = materialize(parts.groupBy("length", "part").agg(F.count("*").alias("n")), "packing")
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    table = plan(counts, capacity)

    def place(found, lengths, ranks):
        lengths, ranks = np.array(lengths, np.int64), np.array(ranks, np.int64)
        # One number orders (length, rank): lengths are few, ranks below 2^40.
        at = np.searchsorted(table[:, 0] << 40 | table[:, 1], lengths << 40 | ranks, "right") - 1
        _, rank, first, each, offset = table[at].T
        return [found, first + (ranks - rank) // each, offset + (ranks - rank) % each * lengths]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = (parts.withColumn("rank", rank).join(base, ["length", "part"])
              .select("piece", "length", F.col("base") + F.col("rank")))
    placed = map_columns(ranked, place, f"piece {ranked.schema['piece'].dataType.simpleString()}, "
                         "sequence_id long, offset long")
    return placed.select("piece.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token sequences of all texts, cut to fit: (id, piece, start, length,
    ids_crc32).

    Each text's ids are followed by ``end_id``; a null or empty text is the end
    id alone. Only what is longer than ``capacity`` is cut, into full pieces
    after a first one that takes the rest. ``start`` is the piece's place among
    the ids of its document.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(ids, texts):
        rows = []
        for id_, data in zip(ids, encoder(tokenizer).encode_all(texts)):
            data += end
            total = len(data) // 4
            start, stop, piece = 0, (total - 1) % capacity + 1, 0
            while start < total:
                rows.append((id_, piece, start, stop - start, zlib.crc32(data[4 * start:4 * stop])))
                start, stop, piece = stop, stop + capacity, piece + 1
        return list(map(list, zip(*rows))) if rows else [[]] * 5

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_columns(source, run, f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, "
                       "length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``token_pieces`` of ``docs`` with their places in packed sequences."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)
