"""Chat conversations as training windows of bounded length, with a mask of the texts to learn.

Turns are marked by control strings; where a text holds such a string itself, it is escaped reversibly. A
conversation longer than the budget is cut between turns: prefix sums of the turns' tokens tell which turns a
window can take. Each window repeats the system turn and a limited history, whose texts are not learnt again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import small_batches
from shelfwise.llm.tokens import ID_BYTES, encoder

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
_START, _END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

_WINDOWS = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()),
    ("n_repeated", pa.int64()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
_WINDOWS_DDL = ("conv_id long, window long, text string, n_tokens long, n_repeated long, "
                "loss_spans array<struct<start: long, end: long>>")


def escape(text: str) -> str:
    r"""``<|`` becomes ``<\|``, and a ``<\|`` that was there before ``<\\|``, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The marked turn, and where its text begins there."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{_START}{name}\n{escape(text)}{_END}\n", len(_START) + len(name) + 1


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns of a window, unescaped."""
    def role(name: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))

    return [(role(name), unescape(content)) for name, content in _TURN.findall(text)]


class ConversationWindows:
    """Cuts one conversation, given turn by turn, into windows; holds no more than the turns of one window."""

    def __init__(self, budget: int, history: int):
        self._budget, self._history = budget, history
        self._system: tuple | None = None
        self._turns: list[tuple] = []  # (role, piece, place of the text, length of the text)
        self._sums = [0]  # tokens before each turn held, and after the last
        self._repeated = self._number = 0

    def _room(self) -> int:
        return self._budget - (self._system[-1] if self._system else 0)

    def add(self, role: str, text: str, piece: str, place: int, tokens: int) -> Iterator[tuple]:
        turn = (role, piece, place, len(piece) - place - len(_END) - 1, tokens)
        if role == "system" and not self._system and not self._turns and not self._number:
            self._system = turn
            return
        if len(self._turns) > self._repeated and self._sums[-1] - self._sums[0] + tokens > self._room():
            yield self.window()
            least = self._sums[-1] - max(0, min(self._history, self._room() - tokens))
            kept = bisect_left(self._sums, least)
            self._turns, self._sums = self._turns[kept:], self._sums[kept:]
            self._repeated = len(self._turns)
        self._turns.append(turn)
        self._sums.append(self._sums[-1] + tokens)

    def window(self) -> tuple:
        """The window of all turns held: its row without the conversation's id."""
        system = [self._system] if self._system else []
        repeated = self._repeated + (len(system) if self._number else 0)
        spans, length = [], 0
        for at, (role, piece, place, chars, _) in enumerate(system + self._turns):
            if role == "assistant" and at >= repeated and chars:
                spans.append({"start": length + place, "end": length + place + chars})
            length += len(piece)
        tokens = sum(turn[-1] for turn in system) + self._sums[-1] - self._sums[0]
        row = (self._number, "".join(turn[1] for turn in system + self._turns), tokens, repeated, spans)
        self._number += 1
        return row

    def last(self) -> Iterator[tuple]:
        if len(self._turns) > self._repeated or not self._number:
            yield self.window()


def format_conversations(turns: DataFrame, tokenizer_path: str, budget: int = BUDGET_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text): one row a window.

    Columns: conv_id, window (from 0), text, n_tokens (at most ``budget``, unless one turn alone is longer),
    n_repeated (turns at the start of the window that an earlier one has, too) and loss_spans, the places of the
    assistant's texts to learn, counted in code points. A first turn of role system leads every window; up to
    ``history`` tokens of turns are repeated before new ones.

    Turns go by ``turn``, then role and text, nulls first. A null role or text is empty, repeated rows are turns
    of their own, and rows without a conv_id form one conversation; other columns are left out. The windows of a
    conversation follow each other in one partition. Tasks stream through the turns, so a very long
    conversation needs no more memory than a window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode

        def formatted() -> Iterator[tuple]:
            for batch in small_batches(batches, "text"):
                rows = batch.to_pydict()
                pieces = [format_turn(*x) for x in zip(rows["role"], rows["text"], strict=True)]
                ids = encode(piece for piece, _ in pieces)
                for conv, role, text, piece, found in zip(rows["conv_id"], rows["role"], rows["text"], pieces, ids,
                                                          strict=True):
                    yield conv, role, text, *piece, len(found) // ID_BYTES

        rows, size = [], 0
        for conv, own in groupby(formatted(), key=lambda turn: turn[0]):
            windows = ConversationWindows(budget, history)
            for found in (part for turn in own for part in windows.add(*turn[1:])):
                rows.append((conv, *found))
                size += len(found[1])
                if size > 1 << 21:
                    yield _batch(rows)
                    rows, size = [], 0
            rows += [(conv, *found) for found in windows.last()]
            size += len(rows[-1][2]) if rows else 0
            if size > 1 << 21:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.select("conv_id", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, _WINDOWS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, type=f.type) for x, f in zip(zip(*rows), _WINDOWS, strict=True)],
                           schema=_WINDOWS)
