"""A bounded memo for per-word work inside Python tasks.

Natural text repeats its words, so a value that depends on one word alone
(its token ids, its code length under a model) is computed once per distinct
word and looked up afterwards. Values are ``bytes``, so a document's result is
one join over its words.
"""

from __future__ import annotations

from collections.abc import Callable


class Recent:
    """A mapping that keeps what was used lately, up to twice ``limit`` entries.

    When ``limit`` new entries have come, those of the round before go, unless
    they were asked for since. Common words thus stay, however many rare ones
    pass by.
    """

    def __init__(self, limit: int):
        self.limit, self.new, self.old = limit, {}, {}

    def get(self, key):
        """The value of ``key``, or None."""
        value = self.new.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.limit:
            self.new, self.old = {}, self.new
        self.new[key] = value


class Memo:
    """Values of words, made by ``make(words)`` for all words not yet known.

    At most about twice ``limit`` words are kept, which bounds the memory and
    changes no result.
    """

    def __init__(self, make: Callable[[list[str]], list[bytes]], limit: int = 300_000):
        self.make, self.known = make, Recent(limit)

    def values(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.new.get, words))
        if None in found:
            missing = {word: self.known.get(word) for word, value in zip(words, found) if value is None}
            new = [word for word, value in missing.items() if value is None]
            for word, value in zip(new, self.make(new)) if new else ():
                missing[word] = value
                if len(word) <= 64:
                    self.known.put(word, value)
            found = [missing[word] if value is None else value for word, value in zip(words, found)]
        return found

    def join(self, words: list[str]) -> bytes:
        return b"".join(self.values(words))
