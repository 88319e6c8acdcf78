"""Token ids in binary record files with an index for reads in any order.

A shard file is a sequence of records::

    length    unsigned 64 bits, of the payload
    check     unsigned 32 bits, masked CRC-32 of the length's bytes
    payload   1 byte (1 if there is a key), 8 bytes signed key, then the ids
    check     unsigned 32 bits, masked CRC-32 of the payload

all little-endian. Ids take 16 bits each in shards named ``.u16`` and 32 bits
in ``.u32``. A check is the CRC-32 rotated right by 15 bits plus a constant, so
that a file of checked records can itself be checked. ``index/`` beside the
shards is a Parquet table with a row per record: where it lies, its key, its
number of ids and how many ids come before it.

Tasks write shards under a name of their own and rename them when complete, so
a lost or repeated task leaves no half-written shard. Paths may be on any store
that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_batches
from postpulse.llm.tokens import encoder

LENGTH, KEY, CHECK = struct.Struct("<Q"), struct.Struct("<?q"), struct.Struct("<I")
SHARD_BYTES = 256 << 20
INDEX = "shard string, offset long, length long, id long, n_tokens long, start long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: bytes) -> bytes:
    """One record holding ``ids`` as they are to lie in the file."""
    payload = KEY.pack(key is not None, key or 0) + ids
    length = LENGTH.pack(len(payload))
    return b"".join((length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload))))


def unframe(data: bytes) -> tuple[int | None, bytes]:
    """The key and ids of one record; raises ``ValueError`` if it is damaged."""
    head = LENGTH.size + CHECK.size
    if len(data) < head + CHECK.size or CHECK.unpack_from(data, LENGTH.size)[0] != masked_crc(data[:LENGTH.size]):
        raise ValueError("damaged record length")
    payload = data[head:-CHECK.size]
    if LENGTH.unpack_from(data)[0] != len(payload) or CHECK.unpack(data[-CHECK.size:])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    known, key = KEY.unpack_from(payload)
    return key if known else None, payload[KEY.size:]


def _open(folder: str):
    from pyarrow import fs

    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


class _Shards:
    """The shard files of one task, in order; a new one after ``SHARD_BYTES``."""

    def __init__(self, folder: str, ending: str):
        self.store, self.root = _open(folder)
        self.store.create_dir(self.root, recursive=True)
        self.task, self.ending, self.count, self.out = TaskContext.get().partitionId(), ending, 0, None

    def write(self, record: bytes) -> tuple[str, int]:
        if self.out is None:
            self.name, self.at = f"shard-{self.task:06d}-{self.count:04d}.{self.ending}", 0
            self.part = f"{self.root}/_{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.part)
        place = self.name, self.at
        self.out.write(record)
        self.at += len(record)
        if self.at >= SHARD_BYTES:
            self.close()
        return place

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.part, f"{self.root}/{self.name}")
            self.out, self.count = None, self.count + 1


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", vocabulary: int = 1 << 16) -> DataFrame:
    """Encode every text, append ``end_id``, and write the records in ascending
    order of the integer ``id_col`` to ``folder``; returns the index.

    A null or empty text gives a record with the end id alone. Rows with a null
    id come first; rows that repeat an id are all written, ordered by text.
    ``vocabulary`` is the number of ids, which decides their width.
    """
    ending, width = ("u16", "<u2") if vocabulary <= 1 << 16 else ("u32", "<u4")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode_all, shards, place, start = encoder(tokenizer).encode_all, _Shards(folder, ending), None, 0
        for ids, texts in batches:
            rows = []
            for key, data in zip(ids, encode_all(texts)):
                tokens = np.frombuffer(data + end, "<u4")
                record = frame(key, tokens.astype(width).tobytes())
                before, place = place, shards.write(record)
                start = start if before and before[0] == place[0] else 0
                rows.append((*place, len(record), key, len(tokens), start))
                start += len(tokens)
            yield list(map(list, zip(*rows))) if rows else [[]] * 6
        shards.close()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    map_batches(ordered, run, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, in their order: (id,
    ids), ``ids`` as little-endian unsigned 32-bit integers. Columns of the
    index are kept. Filter, sort or shuffle the index to choose what is read
    and in which order; neighbouring rows of a shard are read in one go."""
    def run(batches):
        store, root = _open(folder)
        name, source = None, None
        for shards, offsets, lengths, *rest in batches:
            done, size = 0, 0
            ids, keys = [], []
            for row, (shard, offset, length) in enumerate(zip(shards, offsets, lengths)):
                if shard != name:
                    name, source = shard, store.open_input_file(f"{root}/{shard}")
                key, data = unframe(source.read_at(length, offset))
                keys.append(key)
                ids.append(np.frombuffer(data, "<u2" if shard.endswith("u16") else "<u4").astype("<u4").tobytes())
                size += len(ids[-1])
                if size >= 16 << 20 or row == len(shards) - 1:
                    part = slice(done, row + 1)
                    yield [shards[part], offsets[part], lengths[part], keys, *(x[part] for x in rest[1:]), ids]
                    done, size, ids, keys = row + 1, 0, [], []

    return map_batches(index.select("shard", "offset", "length", "id", "n_tokens", "start"), run,
                       INDEX + ", ids binary")


def in_order(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the order written, with ``start`` counted over the whole
    folder: how many ids lie before a record. One task per shard."""
    index = read_index(spark, folder)
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    tasks = max(1, sizes.count())
    ordered = (index.join(base, "shard").withColumn("start", F.col("start") + F.col("base"))
               .repartitionByRange(tasks, "shard", "offset").sortWithinPartitions("shard", "offset"))
    return read_records(ordered, folder)
