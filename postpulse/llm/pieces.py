"""SentencePiece encoding with seeded merge-dropout, and exact decoding.

Pieces are built by merging neighbours, best-ranked merge first. With dropout
each candidate merge is skipped with a given probability as it comes up, so
one text has many segmentations, which makes models robust to how words split.
Which merges are skipped is drawn for every occurrence of a word by itself, by
numbers that follow from the seed and the document: the same seed gives the same
ids on any cluster, and another seed, for instance per epoch, gives others.

The ``sentencepiece`` library samples the merges. It can't tell its mark for a
space from the same character in a text, so texts with that one are merged here.

Decoding gives back the text to the character, whatever was dropped.
"""

from __future__ import annotations

import functools
import heapq
import math
import re
from array import array
from collections.abc import Container
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns
from postpulse.llm.memo import Memo

SPACE = "▁"
# Ways to cut a text into words with the marked spaces before them. The finer one
# also cuts after letters; it serves if no piece of the vocabulary is cut by it.
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
FINE = re.compile(f"{SPACE}*[^{SPACE}{LETTER}]*[{LETTER}]+|{SPACE}*[^{SPACE}{LETTER}]+|{SPACE}+")
COARSE = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Words of more characters are merged through a heap.
LONG = 100
NEVER = float("inf")
MASK = 2**64 - 1
STEP, MIX = 0x9E3779B97F4A7C15, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def scattered(first: int | np.ndarray, count: int = 1) -> np.ndarray:
    """``count`` evenly spread 64-bit numbers that follow from ``first``, or one
    from each of an array (SplitMix64)."""
    x = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(STEP) + np.asarray(first, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


class PieceCoder:
    """Encoder and decoder for a byte-fallback BPE model file."""

    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.word = COARSE if any(len(FINE.findall(piece)) > 1 for piece in self.ids) else FINE
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        texts = [b""] * len(every)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            texts[i] = bytes([byte])
        self.table = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array(list(map(len, texts)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.dropout, self.seed = dropout, seed
        # The chance that a merge is kept, as a logarithm.
        self.keeping = math.log1p(-dropout) if dropout < 1 else -math.inf
        self.memo = Memo(lambda words: [self._merge(word)[0] for word in words], 250_000)
        self.literal_space = self._bytes(SPACE)

    def _bytes(self, text: str) -> bytes:
        return np.array([self.byte_ids[byte] for byte in text.encode()], "<u4").tobytes()

    def _gaps(self, numbers: np.ndarray) -> np.ndarray:
        """How many merges are kept before the next one is skipped."""
        chances = ((numbers >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
        return np.minimum(np.log(chances) / self.keeping, 2**40).astype(np.int64)

    def _skips(self, number: int, size: int) -> list[int]:
        """The merges to skip in a word of ``size`` characters, as their numbers
        in order, to beyond the last that can come up: each made brings up two
        more at most."""
        out, count = [-1], 8
        while out[-1] < 3 * size:
            out += (out[-1] + np.cumsum(self._gaps(scattered(number, count)) + 1)).tolist()
            number, count = (number * MIX[0] + STEP) & MASK, 2 * count
        return out[1:]

    def _sample(self, text: str, key: str) -> bytes:
        """Ids by the library, whose draws follow from ``key``, the text and the
        seed. It seeds its generator once per thread, hence one for each text."""
        from sentencepiece import set_random_generator_seed

        # The largest 32-bit number would stand for a seed of its own choice.
        set_random_generator_seed(xxhash.xxh64_intdigest(key + text, self.seed) % (2**32 - 1))
        with ThreadPoolExecutor(1) as fresh:
            ids = fresh.submit(self.model.encode, text, enable_sampling=True, alpha=self.dropout, nbest_size=-1).result()
        return array("I", ids).tobytes()

    def _merge(self, word: str, skips: Container[int] = ()) -> tuple[bytes, int]:
        """The ids of one word without the merges numbered in ``skips``, and how
        many came up: an agenda of merges, best rank and leftmost first.

        ``agenda[i]`` is the rank of merging part i with the next one. Long
        words go in the same order through a heap.
        """
        if len(word) > LONG:
            parts, tried = self._merge_long(word, skips)
            return self._spell(parts), tried
        parts, rank = list(word), self.ranks.get
        agenda = [rank(first + second, NEVER) for first, second in zip(parts, parts[1:])]
        tried = 0
        while agenda and (best := min(agenda)) < NEVER:
            at = agenda.index(best)
            tried += 1
            if tried - 1 in skips:
                agenda[at] = NEVER
                continue
            parts[at] = merged = parts[at] + parts[at + 1]
            del parts[at + 1], agenda[at]
            if at < len(agenda):
                agenda[at] = rank(merged + parts[at + 1], NEVER)
            if at:
                agenda[at - 1] = rank(parts[at - 1] + merged, NEVER)
        return self._spell(parts), tried

    def _merge_long(self, word: str, skips: Container[int] = ()) -> tuple[list[str], int]:
        parts, size, tried = list(word), len(word), 0
        after, before, agenda = list(range(1, size + 1)), list(range(-1, size - 1)), []

        def propose(left: int, right: int) -> None:
            merged = parts[left] + parts[right]
            if merged in self.ranks:
                heapq.heappush(agenda, (self.ranks[merged], left, right, merged))

        for left in range(size - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            # One of the two may have become part of another piece meanwhile.
            if not parts[left] or not parts[right] or parts[left] + parts[right] != merged:
                continue
            tried += 1
            if tried - 1 in skips:
                continue
            parts[left], parts[right] = merged, ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return list(filter(None, parts)), tried

    def _spell(self, parts: list[str]) -> bytes:
        """Ids of finished parts; a character without a piece is spelled in bytes."""
        try:
            return array("I", map(self.ids.__getitem__, parts)).tobytes()
        except KeyError:
            return b"".join(array("I", [self.ids[part]]).tobytes() if part in self.ids else self._bytes(part)
                            for part in parts)

    def _part(self, text: str, key: str) -> bytes:
        words = self.word.findall(text)
        out = self.memo.values(words)
        if self.dropout and words:
            numbers = scattered(xxhash.xxh64_intdigest(key + text, self.seed), len(words))
            # A word of n characters has n - 1 merges at most while none is skipped.
            reached = np.flatnonzero(self._gaps(scattered(numbers)) < np.array(list(map(len, words))) - 1)
            for at, number in zip(reached.tolist(), numbers[reached].tolist()):
                out[at] = self._merge(words[at], set(self._skips(number, len(words[at]))))[0]
        return b"".join(out)

    def encode(self, text: str | None, name: object = None) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes; none for a null or empty
        text. Documents of different ``name`` drop merges independently. The model's space mark, where a text holds it as a character, is
        spelled in bytes, which keeps it apart from a space."""
        if not text:
            return b""
        if self.dropout and SPACE not in text:
            return self._sample(text, f"{name} ")
        parts = [part.replace(" ", SPACE) for part in text.split(SPACE)]
        parts[0] = SPACE + parts[0]
        return self.literal_space.join(self._part(part, f"{name} {i} ") for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of ``encode``'s ids."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        # Each byte's place in the table of all pieces' bytes.
        places = np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(sizes.sum())
        return self.table[places].tobytes()[1:].decode()


@functools.lru_cache(maxsize=2)
def coder(path: str, dropout: float = 0.0, seed: int = 0) -> PieceCoder:
    """The coder with these settings, one per Python worker."""
    return PieceCoder(path, dropout, seed)


def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, ids), ``ids`` as little-endian unsigned
    32-bit bytes; empty for a null or empty text. Without dropout the ids are
    those of the ``sentencepiece`` library."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(ids, texts):
        return [ids, list(map(coder(model, dropout, seed).encode, texts, ids))]

    return map_columns(source, run, f"id {source.schema['id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Rows (id, ids, text) with the text that each row's ``ids`` stand for."""
    def run(ids, data):
        return [ids, data, [None if x is None else coder(model).decode(x) for x in data]]

    return map_columns(encoded.select("id", "ids"), run,
                       f"id {encoded.schema['id'].dataType.simpleString()}, ids binary, text string")
