"""Token ids of whole texts with a ``tokenizers`` vocabulary, at word speed.

Cutting a text after its words never cuts one of the tokenizer's own pieces, so
the ids of a text are the ids of its parts in a row, and each distinct part is
encoded once per worker. Texts with white space other than the six ASCII
characters are encoded in one piece, and so are those that hold the string of a
special token, which the library reads as that token unless told otherwise.

``encode_all`` takes many texts at once: Arrow cuts them at spaces and finds the
distinct words, so that Python looks at each word once per group of texts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.memo import Memo

SPACE, LETTER = " \t-\r", "A-Za-zÀ-ÖØ-öø-ÿ"
# Stands between words that are cut together. No text to be cut holds it.
BETWEEN = "\x1c"
# White space, then signs, then letters up to the next sign; or, where a letter
# may belong together with what follows it, everything up to white space.
PART = re.compile(f"{BETWEEN}|[{SPACE}]*+[^{BETWEEN}{LETTER}{SPACE}]*+[{LETTER}]++(?=[\0-\x7f]|\\Z)"
                  f"|[{SPACE}]*+[^{BETWEEN}{SPACE}]++|[{SPACE}]++")
# The same without white space, for vocabularies that drop it.
BARE = re.compile(f"{BETWEEN}|[^{BETWEEN}{LETTER}{SPACE}]*+[{LETTER}]++(?=[\0-\x7f]|\\Z)|[^{BETWEEN}{SPACE}]++")
# One piece of the tokenizer, whatever comes before or after it.
WORD = re.compile(f" ?[{LETTER}]++")
# A space with white space on both sides, which is one piece with what precedes it.
INNER_SPACE = re.compile(f"[{SPACE}] (?:[{SPACE}]|\\Z)")
# Characters that are encoded together, to bound the memory.
GROUP = 8 << 20
# White space by Unicode or by Python other than the six ASCII characters.
OTHER_SPACE = tuple(map(chr, (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                              0x205F, 0x3000)))


class TextEncoder:
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit bytes:
    those of the library's own call, or with ``literal`` those that spell the
    strings of special tokens out as ordinary text."""

    def __init__(self, path: str, literal: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.plain, self.marked = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.encode_special_tokens = literal
        added = self.plain.get_added_tokens_decoder().values()
        split, self.model = self.plain.pre_tokenizer, self.plain.model
        self.special = () if literal else tuple(token.content for token in added if token.special)
        self.mark = "<|endoftext|>"
        self.mark_id = self.marked.token_to_id(self.mark)
        self.size = self.plain.get_vocab_size()
        # Vocabularies of lower-case words without white space see " The" and "the" alike.
        kind = self.plain.to_str()
        self.folded = '"type":"Lowercase"' in kind and '"behavior":"Removed","invert":true' in kind
        # Words that are one piece can go to the model, spelled as the library spells their bytes.
        whole_words = self.folded and "[\\\\p{L}]+|" in kind or (
            self.plain.normalizer is None and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex
            and not split.add_prefix_space)
        self.direct = whole_words and isinstance(self.model, models.BPE) and all(token.special for token in added)
        if self.direct:
            fold = str.lower if self.folded else str
            self.spelling = {code: "".join(piece for piece, _ in split.pre_tokenize_str(fold(chr(code))))
                             for code in range(256) if chr(code) == " " or WORD.fullmatch(chr(code))}
            ids = np.arange(self.size, dtype="<u4").tobytes()
            self.packed = [ids[at:at + 4] for at in range(0, len(ids), 4)]
        self.memo = Memo(self._many)

    def whole(self, text: str) -> bytes:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _many(self, words: list[str]) -> list[bytes]:
        """Ids of each word; none for the separator."""
        if BETWEEN in words:
            at = words.index(BETWEEN)
            return [*self._many(words[:at]), b"", *self._many(words[at + 1:])]
        if not self.direct:
            return self._marked(words)
        single = [WORD.fullmatch(word) is not None for word in words]
        others = iter(self._marked([word for word, found in zip(words, single) if not found]))
        tokenize, packed, spelling = self.model.tokenize, self.packed, self.spelling
        return [b"".join([packed[token.id] for token in tokenize(word.translate(spelling))]) if found else next(others)
                for word, found in zip(words, single)]

    def _marked(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one call over all of them: the end-of-text
        token between two words shows where the ids of each end."""
        if not words:
            return []
        if self.mark_id is None or any("<|" in word for word in words):
            return [self.whole(word) for word in words]
        ids = np.array(self.marked.encode_batch_fast([self.mark.join(words)], add_special_tokens=False)[0].ids, "<u4")
        data, start, out = ids.tobytes(), 0, []
        for end in np.flatnonzero(ids == self.mark_id).tolist():
            out.append(data[4 * start:4 * end])
            start = end + 1
        return [*out, data[4 * start:]]

    def encode(self, text: str | None) -> bytes:
        """A null text has no ids."""
        if not text:
            return b""
        if any(found in text for found in OTHER_SPACE + self.special):
            return self.whole(text)
        if self.folded and "Σ" not in text:  # its lower case depends on what follows
            return self.memo.join(BARE.findall(text.lower()))
        return self.memo.join(PART.findall(text))

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """``encode`` of each text, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= GROUP:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str | None]) -> list[bytes]:
        out, places, rests = [b""] * len(texts), [], []
        for place, text in enumerate(texts):
            if not text:
                continue
            if any(found in text for found in OTHER_SPACE + self.special) or (
                    "Σ" in text if self.folded else INNER_SPACE.search(text)):
                out[place] = self.encode(text)
            elif self.folded:
                places.append(place)
                rests.append(text.lower())
            else:
                first, space, rest = text.partition(" ")
                out[place] = self.memo.join(PART.findall(first))
                if space:
                    places.append(place)
                    rests.append(rest)
        if not rests:
            return out
        column = pa.array(rests, pa.large_string())
        cut = pc.ascii_split_whitespace(column) if self.folded else pc.split_pattern(column, " ")
        words = cut.flatten().dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[cut.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        for place, start, end in zip(places, bounds, bounds[1:]):
            out[place] += data[start:end]
        return out

    def _words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Ids of what stands between white space, with the space before it
        where the vocabulary keeps that."""
        pattern, between = (BARE, BETWEEN) if self.folded else (PART, BETWEEN + " ")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words),
                                pa.scalar(between, pa.large_string()))
        parts = pattern.findall(between + joined[0].as_py())
        values = self.memo.values(parts)
        ends = np.cumsum(np.fromiter(map(len, values), np.int64, len(values)))
        starts = ends[np.fromiter(map(BETWEEN.__eq__, parts), bool, len(parts))]
        bounds = np.append(starts, ends[-1])
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(values))])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids from one ``encode``, for lossless vocabularies."""
        return self.plain.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def encoder(path: str, literal: bool = False) -> TextEncoder:
    """The encoder of a vocabulary file, one per Python worker."""
    return TextEncoder(path, literal)
