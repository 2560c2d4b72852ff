"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
that reply is trainable. Turns after the last reply, or a conversation without any, follow as one
example without a trainable part, so that the output holds every turn.

A turn is written as ``### <role>: <text></turn>`` and a line feed. Inside roles and texts the
escape character is doubled and the signs that could start a marker are preceded by it, so markers
are never found in a text and the original can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value

ship_by_value(__name__)

OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>\n"
_SPECIAL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
#: Characters of examples that are gathered before they are handed on.
BATCH_CHARS = 4_000_000

SCHEMA = (
    "conv_id long, example long, text string, target_start long, target_end long, trainable boolean"
)


def escape(text: str) -> str:
    return _SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Examples of rows (conv_id, role, text) that come sorted by conversation and turn."""
    current, prefix, number, pending = None, "", 0, False
    started = False
    for conv, role, text in rows:
        if not started or conv != current:
            if pending:
                yield current, number, prefix, len(prefix), len(prefix), False
            current, prefix, number, started = conv, "", 0, True
        prefix += OPEN + escape(role or "") + BETWEEN
        start = len(prefix)
        prefix += escape(text or "")
        end = len(prefix)
        prefix += CLOSE
        pending = role != "assistant"
        if not pending:
            yield current, number, prefix, start, end, True
            number += 1
    if pending:
        yield current, number, prefix, len(prefix), len(prefix), False


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for b in batches
        for row in zip(b["conv_id"].to_pylist(), b["role"].to_pylist(), b["text"].to_pylist())
    )
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]

    def packed(found):
        columns = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=names
        )

    found, chars = [], 0
    for example in _examples(rows):
        found.append(example)
        chars += len(example[2])
        if chars >= BATCH_CHARS:
            yield packed(found)
            found, chars = [], 0
    if found:
        yield packed(found)


def training_examples(conversations: DataFrame) -> DataFrame:
    """Expand ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) into examples.

    Returns ``conv_id``, ``example`` (from 0), ``text`` (context and reply), the code points
    ``target_start`` and ``target_end`` of the trainable reply, and ``trainable``. Null roles and
    texts count as empty; rows without conv_id form one conversation; rows of a conversation with
    the same turn follow one another by role and text, and repeated rows are turns of their own.
    Tasks stream through sorted turns and hold one conversation's text at a time.
    """
    ordered = (
        conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(_expand, SCHEMA)
