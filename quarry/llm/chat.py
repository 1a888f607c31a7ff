r"""Rebuilding chat conversations from event logs and formatting them for training.

A log row is an event of one turn: ``message`` starts a message, ``delta`` appends
streamed text to it, ``edit`` replaces its text, and ``regenerate`` drops its text
so that later deltas write it anew.  Logs are partitioned by conversation and
sorted by turn and sequence number, then folded as a stream, so a task holds one
message at a time however long a conversation is.

A formatted turn is ``[INST]role\ntext[/INST]`` or, for the assistant, ``text</s>``.
Control strings inside texts get a backslash after their first character
(``[\INST]``); ones that already have backslashes get one more, so unescaping
restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"
_PLAIN = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>|/?SYS>>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>|/?SYS>>)")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and start and end of the part that bears loss."""
    safe = escape(text)
    if role == ASSISTANT:
        return safe + END, 0, len(safe)
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{OPEN}{name}\n{safe}{CLOSE}", 0, 0


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if not turn.startswith(OPEN):
        return ASSISTANT, unescape(turn[:-len(END)])
    name, _, text = turn[len(OPEN):-len(CLOSE)].partition("\n")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name)), unescape(text)


def message_events(messages: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as a log with one event each."""
    return messages.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"),
                           "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages and format them; one row per turn, in order.

    ``events`` holds conv_id, turn, seq, kind, role and text.  Null roles and texts
    count as empty.  A delta, edit or regeneration without a message starts one.
    Equal turns and sequence numbers are ordered by kind, role and text; each
    ``message`` event is a message of its own, repeated ones too.  Returns
    (conv_id, formatted, loss_start, loss_end); rows of a conversation are
    adjacent and in order within their partition.
    """
    log = events.select("conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    key_type = log.schema["conv_id"].dataType.simpleString()
    order = [F.expr("kind != 'message'"), "kind", "role", "text"]
    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", *order)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, role, parts, out, kind_of_key = None, "", None, [], None

        def batch() -> pa.RecordBatch:
            keys, turns = [k for k, _ in out], [t for _, t in out]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind_of_key), pa.array([t[0] for t in turns], pa.string()),
                 pa.array([t[1] for t in turns], pa.int64()), pa.array([t[2] for t in turns], pa.int64())],
                names=["conv_id", "formatted", "loss_start", "loss_end"])

        for rows in batches:
            kind_of_key = rows.schema.field(0).type
            for conv, turn, kind, who, text in zip(*(rows.column(i).to_pylist() for i in (0, 1, 3, 4, 5))):
                if parts is None or kind == "message" or at != (conv, turn):
                    if parts is not None:
                        out.append((at[0], render(role, "".join(parts))))
                    at, role, parts = (conv, turn), who, []
                elif kind != "delta":
                    parts = []
                parts.append(text)
            yield batch()
            out = []
        if parts is not None:
            out = [(at[0], render(role, "".join(parts)))]
            yield batch()

    return ordered.mapInArrow(fold, f"conv_id {key_type}, formatted string, loss_start bigint, loss_end bigint")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and summarise each conversation in one row.

    Takes the result of ``format_conversations`` as it is.  Returns the number of
    turns, a SHA-256 digest of all roles and texts, length and digest of the text
    that bears loss, and the length of the formatted conversation.
    """
    key_type = formatted.schema["conv_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types: list[pa.DataType] = []
        state, out = None, []

        def done() -> list:
            key, n, turns, loss_chars, loss, length = state
            return [key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), length]

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for rows in batches:
            types = [rows.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for key, turn, start, end in zip(*(c.to_pylist() for c in rows.columns)):
                if state is None or state[0] != key:
                    if state is not None:
                        out.append(done())
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(turn)
                bearing = unescape(turn[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(bearing)
                state[4].update(bearing.encode())
                state[5] += len(turn)
            yield batch()
            out = []
        if state is not None:
            out = [done()]
            yield batch()

    return formatted.mapInArrow(summarise, f"conv_id {key_type}, n_turns bigint, turns_sha256 string, "
                                           "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
