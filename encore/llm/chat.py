"""Chat formatting by columnar byte assembly.

A conversation becomes one text: every turn is ``<|turn|>role<|text|>text<|end|>``.
Control strings begin with ``<|``. Where a role or a text holds that itself, or
holds it with backslashes between the two, one more backslash goes in between,
so control strings can't be forged and reading back removes exactly that one.
The bytes of a batch are laid out in numpy: lengths of all segments, their
running sum, and for each column one scatter into a single buffer that Arrow
then takes over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
FORGED = r"<(\\*)\|"
ESCAPED = re.compile(rb"<\\(\\*)\|")
SLICE = 4 << 20
OUTPUT = "conv_id long, n_turns long, formatted string, loss array<struct<start:long,length:long>>"
TURNS = "turns array<struct<role:string,text:string>>, loss string"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, FORGED, r"<\\\1|")


def unescape(text: bytes) -> bytes:
    return ESCAPED.sub(rb"<\1|", text)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths in bytes and the bytes themselves of a string array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, ends, data = texts.buffers()
    edges = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.diff(edges), held


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with all turns in order; the start of each turn with the end of all; the start and length of each text."""
    n = len(roles)
    fixed = [np.frombuffer(x, np.uint8) for x in (TURN, TEXT, END)]
    (role_size, role_data), (text_size, text_data) = bytes_of(roles), bytes_of(texts)
    sizes = np.column_stack([np.full(n, len(TURN)), role_size, np.full(n, len(TEXT)), text_size, np.full(n, len(END))])
    edges = np.concatenate([[0], sizes.ravel().cumsum()]).astype(np.int64)
    starts = edges[:-1].reshape(n, 5)
    out = np.empty(edges[-1], np.uint8)
    for column, header in zip((0, 2, 4), fixed, strict=True):
        out[starts[:, column, None] + np.arange(len(header))] = header
    for column, size, data in ((1, role_size, role_data), (3, text_size, text_data)):
        source = np.concatenate([[0], size.cumsum()])
        row, end = 0, n
        while row < end:  # a slice of the bytes at a time: the indices take eight times their room
            stop = max(row + 1, int(np.searchsorted(source, source[row] + SLICE, "right")) - 1)
            for low in range(int(source[row]), int(source[stop]), SLICE) if stop == row + 1 else [int(source[row])]:
                high = min(low + SLICE, int(source[stop])) if stop == row + 1 else int(source[stop])
                shift = np.repeat(starts[row:stop, column] - source[row:stop], size[row:stop])[low - source[row] : high - source[row]]
                out[np.arange(low, high) + shift] = data[low:high]
            row = stop
    return out, np.append(starts[:, 0], edges[-1]), starts[:, 3], text_size


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: its formatted text and the spans, in bytes, that carry loss.

    ``turns`` has conv_id, turn, role, text. Turns go by number, nulls first;
    equal numbers by role, then text, and repeated rows stay repeated. Null
    roles and texts are empty. Rows without a conv_id form one conversation.
    The spans are the (escaped) texts of ``learned_role``. Conversations are
    dealt to tasks by id; a conversation is one text and so one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last: tuple | None = None

        def finish(table: pa.Table) -> pa.RecordBatch:
            ids = table["conv_id"].combine_chunks()
            keys = np.column_stack([ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()])
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
            roles = table["role"].combine_chunks().fill_null("")
            learned = pc.equal(roles, learned_role).to_numpy(zero_copy_only=False)
            out, starts, text_at, size = assemble(escape(roles), escape(table["text"].combine_chunks().fill_null("")))
            edges = starts[np.append(first, len(ids))]
            texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out))
            counts = np.append(first, len(ids))
            owner = np.repeat(edges[:-1], np.diff(counts))
            spans = pa.StructArray.from_arrays([pa.array((text_at - owner)[learned]), pa.array(size[learned].astype(np.int64))], ["start", "length"])
            loss_edges = np.concatenate([[0], learned.cumsum()])[counts].astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(first)), pa.array(np.diff(counts)), texts.cast(pa.string()), pa.ListArray.from_arrays(pa.array(loss_edges), spans)],
                ["conv_id", "n_turns", "formatted", "loss"],
            )

        for batch in batches:
            ids = batch["conv_id"]
            if not len(ids):
                continue
            tail = ids[len(ids) - 1]
            cut = len(ids)
            while cut and ids[cut - 1] == tail or cut and not tail.is_valid and not ids[cut - 1].is_valid:
                cut -= 1
            if held and (cut or last != (tail.is_valid, tail.as_py())):
                # the conversation held back ends in this batch
                whole = pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
                yield finish(whole)
            elif cut:
                yield finish(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
            last = (tail.is_valid, tail.as_py())
        if held:
            yield finish(pa.Table.from_batches(held))

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return dealt.mapInArrow(run, OUTPUT)


def read_chats(formatted: Column, loss: Column) -> Column:
    """Turns of a formatted conversation, and all text under its loss spans, with escapes undone."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            turns, learned = [], []
            for text, marks in zip(texts, spans, strict=True):
                whole = (text.as_py() or "").encode()
                parts = [part.partition(TEXT) for part in whole.split(TURN)[1:]]
                turns.append([{"role": unescape(r).decode(), "text": unescape(t[: -len(END)]).decode()} for r, _, t in parts])
                learned.append(b"".join(unescape(whole[m["start"] : m["start"] + m["length"]]) for m in marks.as_py() or []).decode())
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(learned, pa.string())], ["turns", "loss"])

    return F.arrow_udf(run, TURNS)(formatted, loss)
