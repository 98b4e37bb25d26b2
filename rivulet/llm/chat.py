"""Chat formatting: conversations become one training text each.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside a role or text are escaped by a backslash after the ``<``, and
``read_turns`` takes it out again, so nothing that a user types can end a turn.

The bytes are assembled by column: segment lengths give cumulative offsets,
offsets give scatter indices, and each column of headers and contents is copied
at once into one buffer, which becomes the Arrow column without another copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

START, SEP, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
_COPY_AT_ONCE = 1 << 22


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.fill_null(""), pattern=r"<(\\*)\|", replacement=r"<\\\1|")


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def _scatter(out: np.ndarray, to: np.ndarray, at: np.ndarray, data: np.ndarray) -> None:
    """Copy string i of ``data`` to position ``to[i]``, a few megabytes at once."""
    first = 0
    while first < len(to):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _COPY_AT_ONCE, "right")) - 1)
        if last == first + 1:
            out[to[first] : to[first] + at[last] - at[first]] = data[at[first] : at[last]]
        else:
            shift = np.repeat(to[first:last] - at[first:last], np.diff(at[first : last + 1]))
            out[np.arange(at[first], at[last]) + shift] = data[at[first] : at[last]]
        first = last


def assemble(roles: pa.Array, texts: pa.Array, first_rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Formatted conversations, and where in its conversation each text lies.

    ``first_rows``: the first row of each conversation. The second result has
    the start and end byte of every row's text.
    """
    columns = [START, _parts(_escape(roles)), SEP, _parts(_escape(texts)), END]
    lengths = np.stack([np.full(len(texts), len(c)) if isinstance(c, bytes) else np.diff(c[0]) for c in columns], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if len(texts) else 0, np.uint8)
    for k, column in enumerate(columns):
        if isinstance(column, bytes):
            out[starts[:, k][:, None] + np.arange(len(column))] = np.frombuffer(column, np.uint8)
        else:
            _scatter(out, starts[:, k], *column)
    begin = starts[first_rows, 0]
    offsets = np.append(begin, len(out)).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(first_rows), pa.py_buffer(offsets), pa.py_buffer(out))
    own = np.repeat(begin, np.diff(np.append(first_rows, len(texts))))
    return formatted, np.stack([starts[:, 3] - own, ends[:, 3] - own], axis=1)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans`` per conversation.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of
    ``turn``, then role and text, so ties and repeated rows have a fixed place.
    A null role or text is an empty one; rows with a null ``conv_id`` form one
    conversation. ``loss_spans`` has the start and end byte in ``formatted`` of
    each text to learn from: those of role ``learn_from``.
    """
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> pa.RecordBatch:
            conv, role, text = (table.column(c).combine_chunks() for c in ("conv_id", "role", "text"))
            codes = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            formatted, spans = assemble(role, text, first)
            ours = pc.equal(role.fill_null(""), learn_from).to_numpy(zero_copy_only=False)
            counts = np.append(0, np.cumsum(ours))[np.append(first, len(text))]
            pairs = pa.StructArray.from_arrays([pa.array(spans[ours, i], pa.int32()) for i in (0, 1)], ["start", "end"])
            return pa.RecordBatch.from_arrays([
                conv.take(pa.array(first)), pa.array(np.diff(np.append(first, len(text))), pa.int64()), formatted,
                pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pairs)], ["conv_id", "n_turns", "formatted", "loss_spans"])

        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column(0)
            codes = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
            cut = int(np.flatnonzero(codes != codes[-1])[-1]) + 1 if (codes != codes[-1]).any() else 0
            if rest and (cut or conv[0].as_py() != rest[-1].column(0)[0].as_py()):
                # The held conversation ends in this batch, or ended before it.
                here = cut if cut else 0
                yield done(pa.Table.from_batches([*rest, batch.slice(0, here)]))
                rest = [batch.slice(here)]
            elif cut:
                yield done(pa.Table.from_batches([batch.slice(0, cut)]))
                rest = [batch.slice(cut)]
            else:
                rest.append(batch)
        if rest:
            yield done(pa.Table.from_batches(rest))

    rows = (turns.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return rows.mapInArrow(format_all, f"conv_id {kind}, n_turns bigint, formatted string, loss_spans array<struct<start: int, end: int>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation was made of."""
    return [(_unescape(role), _unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and digest what was read.

    Equal digests before and after any later step prove that no turn was lost
    or changed. ``turns_sha256`` covers role, line feed, text, line feed of
    every turn; ``loss_sha256`` and ``loss_chars`` the texts to learn from.
    """
    formatted = format_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found, data = read_turns(text), text.encode()
                loss = "".join(_unescape(data[s["start"] : s["end"]].decode()) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in found)
                rows.append((len(found), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
