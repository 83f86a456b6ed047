"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read once by the session and travels to the executors, which need no copy of
their own. Long texts are encoded in parts. A part ends between a word character and a space or
line feed: no match of the split pattern reaches over such a place, so the ids are those of the
whole text.

Defined results: a null or empty text has no ids and decodes to no bytes. Strings that look like
special tokens are ordinary text. Ids decode to the text's exact bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 50_000
ROWS = 200
_SAFE_END = re.compile(r"\w(?=[ \n])")


def load_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token of a rank file: base64 of its bytes, a space, its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_long(text: str, size: int = PART_CHARS) -> list[str]:
    """The text in parts of at least ``size`` characters, cut only where no match can reach over."""
    parts, start = [], 0
    while len(text) - start > size and (end := _SAFE_END.search(text, start + size)):
        parts.append(text[start:end.end()])
        start = end.end()
    return [*parts, text[start:]]


def _encoder(shared: Broadcast, pattern: str) -> Batches:
    """Turns texts (``doc_id``, ``text``) into token ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value,
                                special_tokens={})
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [np.concatenate([bpe.encode_to_numpy(p) for p in split_long(text)])
                       if text else np.empty(0, np.uint32) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))],
                    names=["doc_id", "ids"])

    return encode


def _decoder(shared: Broadcast) -> Batches:
    """Adds the bytes that token ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                decoded = [b"".join(map(token, ids.values.tolist())) if ids.is_valid else None
                           for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return decode


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` with the token ``ids`` of its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("doc_id", "text").mapInArrow(_encoder(shared, pattern), _schema(docs))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``decoded`` bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(shared), f"{_schema(encoded)}, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Both in one pass: ``doc_id``, its token ``ids`` and the ``decoded`` bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encode, decode = _encoder(shared, pattern), _decoder(shared)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode(encode(batches)), f"{_schema(docs)}, decoded binary")


def rank_file(folder: str) -> str:
    """The rank file for many languages in a folder of public tokenizers."""
    return f"{folder.rstrip('/')}/byte_bpe_multi_50k.tiktoken"
