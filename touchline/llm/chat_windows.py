"""Chat conversations as training texts that keep within a token budget, with a mask of what to learn.

A conversation's turns are laid out by a template and cut into windows at turn
ends.  Running totals of the turns' tokens choose the spans: a window takes new
turns while they fit.  The first ``system`` turn is repeated at the front of
every later window, followed by as many of the latest turns as the history
budget holds.  Only ``assistant`` turns are learned, each in the one window
where it is new; what a window repeats is context and stays outside the mask.
No turn is cut or dropped: one that exceeds the budget together with the system
turn has a window of its own.

Turn texts may hold the template's own control strings.  These get one more
backslash in front, which ``parsed_turns`` takes off again, so every text and
role can be read back exactly.

Turns are ordered by number, those without one first, then by role and text.
Every ``STRETCH_TURNS`` turn numbers a new window starts and another task may go
on, so a conversation of any length spreads over tasks; the turns that a
stretch repeats from earlier ones are sent along.  Null texts and roles count as
empty, repeated rows are turns of their own, and rows without a ``conv_id`` form
one conversation.  Extra columns are ignored; no rows give no windows.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from touchline.llm.common import stored

BUDGET = 4096
HISTORY = 512
HISTORY_TURNS = 8
STRETCH_TURNS = 1024
TURN_START, TURN_END = "### ", "</turn>"
CONTROL = re.compile(rf"\\*(?:{TURN_START}|{TURN_END})")
LEARNED_ROLE, SYSTEM_ROLE = "assistant", "system"
SPANS = ArrayType(StructType().add("start", "long").add("end", "long"))
WINDOWS = (
    StructType().add("conv_id", "long").add("stretch", "long").add("window", "long").add("text", "string")
    .add("repeated", "long").add("n_turns", "long").add("n_tokens", "long").add("learned", SPANS)
)
DIGESTS = (
    StructType().add("conv_id", "long").add("n_turns", "long").add("turns_sha256", "string")
    .add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
)


class Turn(NamedTuple):
    role: str
    text: str
    n_tokens: int
    running: int  # tokens of the stretch up to this turn's end


def escaped(text: str) -> str:
    """The text with one more backslash before each control string."""
    return CONTROL.sub(lambda found: "\\" + found.group(), text)


def unescaped(text: str) -> str:
    return CONTROL.sub(lambda found: found.group()[1:], text)


def laid_out(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, with the start and end of its text there."""
    head = TURN_START + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"
    body = escaped(text)
    return f"{head}{body}\n{TURN_END}\n", len(head), len(head) + len(body)


def parsed_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a window's text."""
    at, close = 0, f"\n{TURN_END}\n"
    while at < len(text):
        head = text.index("\n", at)
        end = text.index(close, head + 1)
        role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text[at + len(TURN_START) : head])
        yield role, unescaped(text[head + 1 : end])
        at = end + len(close)


def approximate_tokens(text: Column) -> Column:
    """A token for every four bytes begun."""
    return F.ceil(F.octet_length(text) / 4)


def long_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, stretches) of the conversations with turn numbers beyond their first stretch."""
    stretch = F.floor(F.col("turn") / STRETCH_TURNS)
    beyond = turns.where(stretch != 0).groupBy("conv_id").agg(F.array_sort(F.collect_set(stretch)).alias("stretches"))
    return stored(beyond, "long-conversations")


def with_visits(turns: DataFrame, beyond: DataFrame) -> DataFrame:
    """``turns`` with their stretch, and once more in each later stretch that repeats them.

    ``visit`` is 0 for the system turn of an earlier stretch, 1 for turns just
    before the stretch, and 2 for its own turns.
    """
    order = F.struct(F.col("turn").isNotNull(), "turn", "role", "text")
    own = turns.select("*", F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(0)).alias("stretch"), F.lit(2).alias("visit"))
    reached = beyond.select(F.col("conv_id").alias("conv"), F.explode("stretches").alias("later"))
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    in_time = F.col("stretch") < F.col("later")
    first = own.where(F.col("role") == SYSTEM_ROLE).join(reached, same & in_time).groupBy("conv_id", "later").agg(F.min_by(F.struct("turn", "role", "text", "n_tokens"), order).alias("t"))
    systems = first.select("conv_id", "t.*", F.col("later").alias("stretch"), F.lit(0).alias("visit"))
    late = own.where(F.pmod("turn", F.lit(STRETCH_TURNS)) >= STRETCH_TURNS - HISTORY_TURNS)
    tails = late.join(reached, same & (F.col("stretch") + 1 == F.col("later"))).select(*turns.columns, F.col("later").alias("stretch"), F.lit(1).alias("visit"))
    return own.unionByName(systems).unionByName(tails)


def chat_windows(
    conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, count_tokens: Callable[[Column], Column] = approximate_tokens
) -> DataFrame:
    """Windows of at most ``budget`` tokens, of which up to ``history`` repeat earlier turns.

    Returns conv_id, stretch and window (which order the windows of a
    conversation), text, repeated (how many turns at its front are repeated),
    n_turns, n_tokens and learned (spans of the text to learn, in code points).
    ``count_tokens`` turns a text column into its number of tokens.
    """
    return windows_of(conversations, long_conversations(conversations), budget, history, count_tokens)


def windows_of(
    conversations: DataFrame, beyond: DataFrame, budget: int = BUDGET, history: int = HISTORY, count_tokens: Callable[[Column], Column] = approximate_tokens
) -> DataFrame:
    """``chat_windows`` for conversations whose ``long_conversations`` are known."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    frame = F.concat(F.lit(f"{TURN_START}\n\n{TURN_END}\n"), role)
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), (count_tokens(text) + count_tokens(frame)).alias("n_tokens")
    )
    place = Window.partitionBy("conv_id", "stretch").orderBy("visit", F.asc_nulls_first("turn"), "role", "text")
    running = F.sum("n_tokens").over(place.rowsBetween(Window.unboundedPreceding, 0))
    ordered = with_visits(turns, beyond).withColumn("running", running)
    return ordered.select("conv_id", "stretch", "visit", "role", "text", "n_tokens", "running").mapInArrow(cutter(budget, history), WINDOWS)


def python_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def arrow_batches(rows: Iterator[tuple], schema: StructType, size: int = 200) -> Iterator[pa.RecordBatch]:
    kinds = to_arrow_schema(schema)
    for some in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), kinds.types, strict=True)], schema=kinds)


def cutter(budget: int, history: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts a stream of turns, ordered by stretch and visit, into windows; holds one window at a time."""

    def window(repeated: list[Turn], new: list[Turn]) -> tuple:
        text, length, learned = [], 0, []
        for place, turn in enumerate(repeated + new):
            shown, start, end = laid_out(turn.role, turn.text)
            if place >= len(repeated) and turn.role == LEARNED_ROLE:
                learned.append({"start": length + start, "end": length + end})
            text.append(shown)
            length += len(shown)
        return "".join(text), len(repeated), len(repeated) + len(new), sum(t.n_tokens for t in repeated + new), learned

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        system, recent, repeated, new = None, deque(maxlen=HISTORY_TURNS), [], []
        for _, _, visit, *fields in rows:
            turn = Turn(*fields)
            if new and sum(t.n_tokens for t in repeated) + turn.running - new[0].running + new[0].n_tokens > budget:
                yield window(repeated, new)
                new = []
            if visit == 2:
                if not new:
                    front = [system] if system else []
                    room = min(history, budget - turn.n_tokens - sum(t.n_tokens for t in front))
                    latest = [t for t in recent if recent[-1].running - t.running + t.n_tokens <= room]
                    repeated = front + [t for t in latest if not system or t[:2] != system[:2]]
                new.append(turn)
            if visit:
                recent.append(turn)
            if system is None and turn.role == SYSTEM_ROLE:
                system = turn
        if new:
            yield window(repeated, new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = groupby(python_rows(batches), key=itemgetter(0, 1))
        return arrow_batches(((*key, number, *found) for key, rows in stretches for number, found in enumerate(cut(rows))), WINDOWS)

    return run


def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation in a stream of windows in order; holds one window at a time."""

    def digest(conv_id: int | None, windows: Iterator[tuple]) -> tuple:
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = n_learned = length = 0
        for _, _, _, text, repeated, _, _, spans in windows:
            length += len(text)
            for role, body in islice(parsed_turns(text), repeated, None):
                turns.update(f"{role}\n{body}\n".encode("utf-8", "replace"))
                n_turns += 1
            for span in spans:
                target = unescaped(text[span["start"] : span["end"]])
                learned.update(target.encode("utf-8", "replace"))
                n_learned += len(target)
        return conv_id, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), length

    conversations = groupby(python_rows(batches), key=itemgetter(0))
    return arrow_batches((digest(conv_id, windows) for conv_id, windows in conversations), DIGESTS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the windows of every conversation hold, read back from their texts and masks.

    Conversations of one stretch are read where they are cut.  Only the windows
    of longer ones are brought together, as a stream: a digest needs its bytes in order.
    """
    beyond = long_conversations(conversations)
    kept, other = conversations.alias("c"), beyond.select(F.col("conv_id").alias("conv"))
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    short = windows_of(kept.join(other, same, "left_anti"), beyond.limit(0))
    long = windows_of(kept.join(other, same, "left_semi"), beyond)
    together = long.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
    return short.mapInArrow(read_back, DIGESTS).union(together.mapInArrow(read_back, DIGESTS))
