"""Conversations as training text with a loss mask, assembled column by column.

A turn reads ``<|role|>``, the role, a line end, the text and ``<|end|>``.
Control strings inside roles and texts get a backslash behind their first
character, one more if there are some already, so that reading back restores
every text. A batch of turns is assembled at once: segment lengths give
offsets, offsets give the target of every byte, and headers and contents are
copied into one buffer, which becomes the result column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "<|role|>", "\n", "<|end|>"
# Control strings of this template and of other common ones: <|...|>, <s>, </s>, [INST], [/INST].
ESCAPE = r"([<\[])(\\*)(\||/?s>|/?INST\])"
UNESCAPE = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
# A line end would close the header, so roles write it, and the sign that marks it, as two digits.
ROLE_CODES = {"%": "%25", "\n": "%0A"}

FORMATTED = "conv_id long, formatted string, loss array<struct<start:long,end:long>>"


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), ESCAPE, r"\1\\\2\3")


def _assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join the segments of each row: the bytes of all rows, and where each segment of each row starts and the last ends."""
    columns = [segment.cast(pa.large_binary()) for segment in segments]
    offsets = [np.frombuffer(c.buffers()[1], np.int64)[c.offset : c.offset + len(c) + 1] for c in columns]
    lengths = np.stack([np.diff(o) for o in offsets], axis=1)
    edges = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(edges[-1], np.uint8)
    for place, (column, offset) in enumerate(zip(columns, offsets)):
        data, size = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offset[0] : offset[-1]], lengths[:, place]
        # Byte i of the column goes to its segment's start plus its place in the segment.
        shift = edges[place : -1 : len(columns)] - (offset[:-1] - offset[0])
        out[np.repeat(shift, size) + np.arange(len(data))] = data
    return out, edges


def _format(batch: pa.Table) -> pa.RecordBatch:
    """Rows of ``conv_id`` and ``turns`` (a list of role and text) to formatted text and the spans to learn from."""
    turns = batch["turns"].combine_chunks()
    ends = turns.offsets.to_numpy() - turns.offsets[0].as_py()
    roles, texts = (pc.struct_field(turns.flatten(), name).fill_null("") for name in ("role", "text"))
    plain = roles
    for char, code in ROLE_CODES.items():
        plain = pc.replace_substring(plain, char, code)
    fixed = lambda text: pa.array([text]).take(pa.array(np.zeros(len(roles), np.int64)))
    data, edges = _assemble([fixed(OPEN), _escaped(plain), fixed(BETWEEN), _escaped(texts), fixed(CLOSE)])

    rows = edges[::5][ends]
    formatted = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data)])
    # In code points: bytes that continue a character do not count.
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    learned = np.flatnonzero(pc.equal(roles, "assistant").to_numpy(zero_copy_only=False))
    owner = np.searchsorted(ends, learned, side="right") - 1
    start, end = (chars[edges[5 * learned + place]] - chars[rows[owner]] for place in (3, 4))
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, ends), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([batch["conv_id"].combine_chunks(), formatted.cast(pa.string()), loss], ["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame, rows_at_once: int = 256) -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss``: the spans of the assistant's texts, in code points, end exclusive.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text
    counts as empty. Turns with equal numbers, repeated rows included, all stay and
    follow each other by role and text. Nothing ties rows without a conv_id together,
    so each is a conversation of its own. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversation = F.col("conv_id").cast("long")
    alone = F.when(conversation.isNull(), F.monotonically_increasing_id())
    rows = turns.select(conversation.alias("conv_id"), alone.alias("alone"), turn.alias("said"))
    gathered = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("said")).alias("turns")).drop("alone")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                yield _format(pa.Table.from_batches([batch.slice(start, rows_at_once)]))

    return gathered.mapInArrow(formatted, FORMATTED)


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "$1$2$3")


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>")

    def turn(part: Column) -> Column:
        role = _unescaped(F.substring_index(F.substr(part, F.lit(len(OPEN) + 1)), BETWEEN, 1))
        for char, code in reversed(ROLE_CODES.items()):
            role = F.replace(role, F.lit(code), F.lit(char))
        text = F.substr(part, F.instr(part, BETWEEN) + 1)
        return F.struct(role.alias("role"), _unescaped(text).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    parts = F.transform(loss, lambda span: _unescaped(F.substr(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))
    return F.array_join(parts, "")
