"""Chat transcripts for training, rebuilt from event logs.

A log holds events of messages: ``message`` opens one with its text, ``delta`` adds streamed text, ``edit`` replaces the text, and
``regenerate`` discards it so that later deltas write it anew. Messages stand in the order of their first events.

A turn is written as ``### role: text</turn>`` and a line end. Backslashes, ``</turn>``, ``### `` and, in roles, colons get a
backslash before them, so a text can never pass for a turn mark and reads back exactly. The loss mask covers the text of
assistant turns and nothing else.

Null texts count as empty and null roles as the empty role. Events without a sequence number come first; ties are ordered by kind,
role and text. Repeated messages stay repeated.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm import text as tx

_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, seq, kind, message_id, role, text) to final messages (conv_id, position, role, text).

    Only the events of one message meet in one place, never those of a whole conversation.
    """
    event = F.struct("seq", (F.col("kind") == "delta").alias("adds"), F.coalesce("role", F.lit("")).alias("role"),
                     F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))
    log = F.sort_array(F.collect_list(event))
    text = F.aggregate("log", F.lit(""), lambda done, e: F.when(e["adds"], F.concat(done, e["text"])).otherwise(e["text"]))
    return (events.groupBy("conv_id", "message_id").agg(log.alias("log"))
            .select("conv_id", F.col("log")[0]["seq"].alias("position"), F.col("log")[0]["role"].alias("role"), text.alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """Each message as the part it has in the transcript, with the range of the loss mask in it (in characters).

    A conversation's transcript is its parts in order of position, role and text.
    """
    def escaped(column: str, marks: tuple[str, ...]):
        out = F.replace(F.col(column), F.lit("\\"), F.lit("\\\\"))
        for mark in marks:
            out = F.replace(out, F.lit(mark), F.lit("\\" + mark))
        return out

    head = F.concat(F.lit("### "), escaped("role", (":", "</turn>", "### ")), F.lit(": "))
    body = escaped("text", ("</turn>", "### "))
    loss = F.when(F.col("role") == "assistant", F.length(body)).otherwise(0)
    return messages.select("conv_id", "position", "role", "text", F.concat(head, body, F.lit("</turn>\n")).alias("part"),
                           F.length(head).alias("loss_start"), loss.alias("loss_length"))


def parse(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a transcript or of a part of one."""
    return [tuple(_ESCAPED.sub(r"\1", x) for x in turn) for turn in _TURN.findall(transcript)]


def transcript_digests(parts: DataFrame) -> DataFrame:
    """One row per conversation, read back from the rendered parts.

    Parts stream through in order, so a conversation of any length takes constant memory.
    """
    def digest(batches):
        conv, state = None, None

        def result():
            turns, text, loss_chars, loss, chars = state
            return tx.record(conv_id=pa.array([conv], pa.int64()), n_turns=[turns], turns_sha256=[text.hexdigest()],
                             loss_chars=[loss_chars], loss_sha256=[loss.hexdigest()], formatted_chars=[chars])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "part", "loss_start", "loss_length"))
            for number, part, start, length in zip(*columns):
                if state is None or number != conv:
                    if state is not None:
                        yield result()
                    conv, state = number, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(part):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                masked = _ESCAPED.sub(r"\1", part[start:start + length])
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(part)
        if state is not None:
            yield result()

    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "position", "role", "text")
            .select("conv_id", "part", "loss_start", "loss_length")
            .mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                "formatted_chars bigint"))

