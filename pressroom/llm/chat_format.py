"""Chat formatting: conversations as one training text each, with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>`` and a line feed. Markers start with
``<|``. Inside roles and texts, ``<``, any backslashes and ``|`` in a row get one more backslash,
so a text never holds a marker and every text can be read back unchanged.

The texts are assembled column by column: segment lengths give offsets, offsets give the place
of every byte, and headers and contents are copied into one buffer that Arrow then reads as an
array of strings. Rows arrive sorted by conversation, so a task holds little more than the
conversation at hand.

Defined results: turns go in the order of ``turn`` (null first), then role and text; repeated
rows are turns of their own; null roles and texts are empty; rows without a conversation id form
one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"
TRAINED_ROLE = "assistant"
#: Conversations are assembled together up to about this many bytes of text.
CHUNK_BYTES = 32 << 20
_ESCAPED = re.compile(r"<(\\*)\\\|")


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column.cast(pa.string()), ""),
                                      pattern=r"<(\\*)\|", replacement=r"<\1\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the length of each string."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
    return raw, np.diff(ends)


def _scatter(out: np.ndarray, raw: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> None:
    """Copy the strings in ``raw`` to ``starts``."""
    out[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(raw))] = raw


def assemble(table: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
    """The conversations of ``table``; ``first`` has the number of each one's first row."""
    roles, texts = _escape(table.column("role")), _escape(table.column("text"))
    (role_raw, role_len), (text_raw, text_len) = _bytes_of(roles), _bytes_of(texts)
    sizes = len(TURN) + role_len + len(TEXT) + text_len + len(END)
    turn_at = np.concatenate([[0], np.cumsum(sizes)])
    role_at = turn_at[:-1] + len(TURN)
    text_at = role_at + role_len + len(TEXT)
    buffer = pa.allocate_buffer(int(turn_at[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for marker, at in ((TURN, turn_at[:-1]), (TEXT, role_at + role_len), (END, text_at + text_len)):
        out[at[:, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    _scatter(out, role_raw, role_len, role_at)
    _scatter(out, text_raw, text_len, text_at)
    formatted = pa.StringArray.from_buffers(
        len(first), pa.py_buffer(np.append(turn_at[first], turn_at[-1]).astype(np.int32)), buffer)

    # The mask counts characters, from the start of each conversation.
    role_chars, text_chars = (pc.utf8_length(x).to_numpy(zero_copy_only=False).astype(np.int64)
                              for x in (roles, texts))
    ends = np.cumsum(len(TURN) + role_chars + len(TEXT) + text_chars + len(END))
    turns = np.diff(np.append(first, len(table)))
    text_end = ends - len(END) - np.repeat(np.concatenate([[0], ends])[first], turns)
    trained = pc.equal(pc.fill_null(table.column("role"), ""), TRAINED_ROLE).to_numpy(zero_copy_only=False)
    masked = pa.array(np.concatenate([[0], np.cumsum(trained)])[np.append(first, len(table))].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [table.column("conv_id").take(pa.array(first)), pa.array(turns), formatted,
         pa.ListArray.from_arrays(masked, pa.array((text_end - text_chars)[trained])),
         pa.ListArray.from_arrays(masked, pa.array(text_end[trained]))],
        names=["conv_id", "n_turns", "formatted", "loss_starts", "loss_ends"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def ready(rows: pa.RecordBatch, last: bool) -> tuple[list[pa.RecordBatch], pa.RecordBatch | None]:
        """The conversations of ``rows`` that are complete, and the rows of the last one."""
        ids = rows.column("conv_id")
        key, null = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (null[1:] != null[:-1])]))
        stop = len(rows) if last else int(first[-1])
        done = first if last else first[:-1]
        return ([assemble(rows.slice(0, stop), done)] if len(done) else [],
                None if last else rows.slice(stop))

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            out, rest = ready(pa.concat_batches(held), last=False)
            yield from out
            # A conversation longer than a chunk is looked at again only after as much has come again.
            held, size = [rest], 0
    if held:
        yield from ready(pa.concat_batches(held), last=True)[0]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, the ``formatted`` text, and where the
    texts of trained turns start and end in it, in characters (``loss_starts``, ``loss_ends``)."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(_format, f"conv_id {kind}, n_turns long, formatted string, "
                                 "loss_starts array<long>, loss_ends array<long>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN.decode())[1:]:
        role, _, text = turn.partition(TEXT.decode())
        turns.append((unescape(role), unescape(text.removesuffix(END.decode()))))
    return turns


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for conv, text, starts, ends in zip(*(batch.column(i).to_pylist() for i in range(4))):
            turns = read_turns(text)
            loss = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
            rows.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                         len(loss), sha(loss), len(text)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (
                    batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def format_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when read back: the number and digest of its turns,
    the length and digest of the text under its loss mask, and its own length."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(
        _digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                  "loss_sha256 string, formatted_chars long")
