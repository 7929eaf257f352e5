"""Byte-pair encoding and decoding of whole corpora with reuse of repeated chunks.

A rolling hash over the text's bytes cuts it where its content says so, hence a
passage is cut alike wherever it stands. Each Python worker keeps the ids of the
chunks it has met, so a repeated one is encoded once there. Chunk joins are then
repaired: the text around a join is encoded anew, out to the nearest places on
both sides where a token begins whatever surrounds it, so that the result agrees
with the encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from swapflow.llm.shingles import rolling_hash, text_bytes
from swapflow.llm.tokens import byte_of_character, encoder

WINDOW = 24
MEAN_CHUNK = 1024
STORED_BYTES = 40_000_000
OBJECT_BYTES = 200
MAX_PIECES = 250_000
ROWS_AT_ONCE = 500

# A space between two of these begins a token under every split pattern that joins a word to the space before it.
PRINTED = np.array([33 <= b < 127 for b in range(256)])


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut the texts ``data``: their bounds, and the sure token starts next to each content-defined join."""
    inner = slice(1, -1)
    sure = np.flatnonzero((data[inner] == 32) & PRINTED[data[:-2]] & PRINTED[data[2:]]) + 1
    joins = np.flatnonzero(rolling_hash(data, WINDOW) < np.uint64((1 << 64) // MEAN_CHUNK)) + WINDOW
    begin = bounds[np.searchsorted(bounds, joins, "right") - 1]
    joins = joins[joins - begin >= WINDOW]  # else the hash would depend on the text before
    after = np.searchsorted(sure, joins)
    near = np.concatenate((sure[after[after > 0] - 1], sure[after[after < len(sure)]]))
    return np.unique(np.concatenate((bounds, near)))


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the ids of chunks, in about ``STORED_BYTES`` of memory."""

    def __init__(self, path: str):
        self.encoder, self.known, self.stored = encoder(path, MAX_PIECES), {}, 0

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        for data, bounds in text_bytes(texts):
            if len(data) < 3:
                yield from self.encoder.encode([data[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])])
                continue
            at, raw = cuts(data, bounds), data.tobytes()
            ends = at.tolist()
            parts = [raw[a:b] for a, b in zip(ends, ends[1:])]
            new = list(set(parts).difference(self.known))
            if self.stored > STORED_BYTES:
                self.known.clear()
                self.stored, new = 0, list(set(parts))
            for part, ids in zip(new, self.encoder.encode([p.decode() for p in new])):
                self.known[part] = ids
                self.stored += len(part) + len(ids) + OBJECT_BYTES
            place = np.searchsorted(at, bounds).tolist()
            for a, b in zip(place, place[1:]):
                yield b"".join(map(self.known.__getitem__, parts[a:b]))


@lru_cache(maxsize=1)
def _chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> list[bytes]:
    """What each id stands for."""
    library = Tokenizer.from_file(path)
    special, byte = library.get_added_tokens_decoder(), byte_of_character()
    vocabulary = {i: t for t, i in library.get_vocab(with_added_tokens=True).items()}
    return [special[i].content.encode() if i in special else bytes(byte[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the ids that ``tokenizer`` gives for the whole text.

    Ids are little-endian unsigned 32-bit integers in one binary value; no special
    tokens are added. A null text counts as empty and has no ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(chunks.encode(part["text"]), pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, ids binary")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to the ``doc_id, ids`` rows of ``encode``, for tokenizers that work on bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _token_bytes(tokenizer).__getitem__
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                texts = [b"".join(map(of, np.frombuffer(ids.as_buffer(), "<u4").tolist())).decode(errors="replace") for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(read, f"doc_id {kind}, ids binary, text string")
