"""Format conversations into training windows of a token budget, with a loss mask.

A conversation's turns are taken in order. Their running token total decides where
a window ends, always between two turns. The next window starts with the system turn
and with the latest turns that fit the history budget; these repeats serve as context
only. The loss mask covers each assistant text once, where it appears as a new turn.

A turn is written as ``<s>[INST]role[/INST]text</s>``. The same strings inside a role
or text get a backslash after their bracket, one more if they have some already, so
that reading back restores them.

Rows of a conversation are streamed in the order of turn, role and text; a task holds
one window of it at a time. Defined results: null role and text are empty; repeated
rows are turns of their own; a turn over the budget has a window of its own beside the
system turn. An empty table has no windows, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import word_count

BUDGET = 1024
HISTORY = 256
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
WINDOWS = "conv_id long, window int, text string, n_repeated int, n_tokens long, loss array<struct<start:int,end:int>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str, int]], repeated: int) -> tuple[str, list[dict]]:
    """The window's text, and where its new assistant texts lie."""
    out, at, loss = [], 0, []
    for i, (role, text, _) in enumerate(turns):
        head, body = f"<s>[INST]{escape(role)}[/INST]", escape(text)
        start = at + len(head)
        if role == "assistant" and i >= repeated:
            loss.append({"start": start, "end": start + len(body)})
        out.append(f"{head}{body}</s>")
        at += len(out[-1])
    return "".join(out), loss


class Windower:
    """Collects the turns of one conversation into windows."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.turns, self.system, self.repeated, self.total, self.window = [], [], 0, 0, 0

    def add(self, turn: tuple[str, str, int]) -> list[tuple]:
        done = []
        if self.total + turn[2] > self.budget and len(self.turns) > self.repeated:
            done.append(self.close())
            self.open(turn[2])
        if turn[0] == "system" and not self.window and len(self.turns) == len(self.system):
            self.system.append(turn)
        self.turns.append(turn)
        self.total += turn[2]
        return done

    def open(self, coming: int) -> None:
        """Start a window with the system turn and the history that leaves room for the coming turn."""
        room = min(self.history, self.budget - coming - sum(t[2] for t in self.system))
        recent = []
        for turn in reversed(self.turns[len(self.system):]):
            room -= turn[2]
            if room < 0:
                break
            recent.insert(0, turn)
        self.turns = self.system + recent
        self.repeated, self.total = len(self.turns), sum(t[2] for t in self.turns)

    def close(self) -> tuple:
        text, loss = render(self.turns, self.repeated)
        self.window += 1
        return self.conv_id, self.window - 1, text, self.repeated, self.total, loss


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window, text, n_repeated leading turns, n_tokens, loss spans.

    A turn's tokens are counted as its words and four for its marks.
    """
    names = [name.split()[0] for name in WINDOWS.replace("struct<start:int,end:int>", "").split(", ")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv_id, role, text, tokens in batch.itertuples(index=False):
                if current is None or conv_id != current.conv_id:
                    done += [current.close()] if current else []
                    current = Windower(conv_id, budget, history)
                done += current.add((role, text, tokens))
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.close()], columns=names)

    empty = F.lit("")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"),
                                 F.coalesce("text", empty).alias("text")).where("conv_id is not null")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", (word_count(F.col("text")) + 4).alias("tokens")).mapInPandas(
        stream, WINDOWS)


def read_window(text: str, repeated: int, loss: list[dict]) -> tuple[list[dict], str]:
    """The new turns of a window, and the text under its loss mask."""
    turns = [{"role": unescape(m[1]), "text": unescape(m[2])} for m in TURN.finditer(text)][repeated:]
    return turns, "".join(unescape(text[s["start"]:s["end"]]) for s in loss)


def read_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: their new turns as (role, text), and the text under the loss mask."""
    schema = "conv_id long, window int, turns array<struct<role:string,text:string>>, loss_text string, n_chars long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, window, text, repeated, loss in batch.itertuples(index=False):
                rows.append((conv_id, window, *read_window(text, repeated, loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "window", "turns", "loss_text", "n_chars"])

    return windows.select("conv_id", "window", "text", "n_repeated", "loss").mapInPandas(read, schema)


class Digest:
    """Counts and digests of one conversation, brought up to date with each of its windows."""

    def __init__(self, conv_id: int):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, repeated: int, loss: list[dict]) -> None:
        turns, loss_text = read_window(text, repeated, loss)
        for turn in turns:
            self.turns.update(f"{turn['role']}\n{turn['text']}\n".encode())
        self.loss.update(loss_text.encode())
        self.n_turns += len(turns)
        self.loss_chars += len(loss_text)
        self.chars += len(text)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of all loss text as read back from its windows.

    The windows of a conversation follow each other in one task; none is kept, however many there are.
    """
    names = [name.split()[0] for name in DIGESTS.split(", ")]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, repeated, loss in batch.itertuples(index=False):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = Digest(conv_id)
                current.add(text, repeated, loss)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    return chat_windows(conversations).select("conv_id", "text", "n_repeated", "loss").mapInPandas(digest, DIGESTS)
