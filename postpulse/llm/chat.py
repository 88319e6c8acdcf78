"""Conversations as token ids with a loss mask, assembled from segments.

A conversation is rendered as ::

    <turn>role
    text
    </turn>

per turn. The three control strings (``<turn>``, the line end after the role,
and the closing line) are single reserved ids above the tokenizer's vocabulary.
Roles and texts are encoded on their own, so no text can produce a control id
or merge with a neighbour. A control string that occurs in a text is escaped
with a backslash as well, so the rendered form can be read back too.

The loss mask covers the texts of the trained roles: +1 where such a segment
starts, -1 where it ends, summed up from the left.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_batches
from postpulse.llm.tokens import encoder

START, SAYS, END = "<turn>", "\n", "\n</turn>\n"
CONTROL = re.compile(r"\\*</?turn>")
ESCAPED = re.compile(r"\\(\\*</?turn>)")


def escape(text: str) -> str:
    """``text`` with one more backslash before every control string."""
    return CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def assemble(turns: list[tuple[str | None, str | None]], tokenizer: str,
             trained: tuple[str, ...] = ("assistant",)) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask (0 or 1 per id) of (role, text) turns."""
    tokens = encoder(tokenizer, literal=True)
    start, says, end = range(tokens.size, tokens.size + 3)
    segments, learned = [], []
    for role, text in turns:
        for part, learn in (([start], False), (escape(role or ""), False), ([says], False),
                            (escape(text or ""), role in trained), ([end], False)):
            ids = np.frombuffer(tokens.encode(part), "<u4") if isinstance(part, str) else np.array(part, "<u4")
            segments.append(ids)
            learned.append(learn)
    places = np.concatenate([[0], np.cumsum([len(ids) for ids in segments])]).astype(np.int64)
    steps, learned = np.zeros(places[-1] + 1, np.int64), np.array(learned, bool)
    np.add.at(steps, places[:-1][learned], 1)
    np.add.at(steps, places[1:][learned], -1)
    return np.concatenate(segments), np.cumsum(steps)[:-1]


def read_back(ids: np.ndarray, mask: np.ndarray, tokenizer: str) -> tuple[list[tuple[str, str]], list[str], str]:
    """The turns, the texts under the mask, and the rendered conversation."""
    tokens = encoder(tokenizer, literal=True)
    controls = {tokens.size: START, tokens.size + 1: SAYS, tokens.size + 2: END}
    rendered, fields = [], []
    edges = np.flatnonzero(ids >= tokens.size)
    for at, until in zip(edges, [*edges[1:], len(ids)]):
        text = tokens.decode(ids[at + 1:until])
        rendered += controls[int(ids[at])], text
        if ids[at] != tokens.size + 2:
            fields.append(unescape(text))
    runs = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    learned = [unescape(tokens.decode(ids[a:b])) for a, b in zip(runs[::2], runs[1::2])]
    return list(zip(fields[::2], fields[1::2])), learned, "".join(rendered)


def format_conversations(turns: DataFrame, tokenizer: str, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: (conv_id, ids, loss_mask).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``
    (null first), then role and text; repeated rows are turns of their own. A
    null role or text counts as empty. A null conv_id is one conversation.

    A task sorts its conversations and reads them as a stream, holding one at
    a time, so only a single conversation has to fit into memory.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def row(conversation, held):
        ids, mask = assemble(held, tokenizer, trained)
        return [conversation], [ids.astype(np.int32)], [mask.astype(np.int8)]

    def run(batches):
        current, held = None, []
        for conversations, _, roles, texts in batches:
            for conversation, role, text in zip(conversations, roles, texts):
                if held and conversation != current:
                    yield row(current, held)
                    held = []
                current = conversation
                held.append((role, text))
        if held:
            yield row(current, held)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(ordered, run, f"conv_id {kind}, ids array<int>, loss_mask array<tinyint>")
