"""Packing tokenized examples into training sequences under several limits at once.

A sequence holds at most so many tokens, so many segments (pieces of examples) and so many
loss-bearing tokens. This is vector bin packing: every example is a vector of what it needs, every
sequence a vector of what is left. The next example is the one that fits and whose needs have the
largest dot product with what is left, both measured in parts of the limits, so that examples
heavy in one resource go where that resource is plentiful.

An example longer than a sequence is cut into full sequences and a rest. When no example fits into
what is left, one is cut to fill it. At the end of a partition the last tokens go into sequences
whose lengths are powers of two, which need no padding. A sequence is closed with room left only
if its segment or loss limit is reached.

Every partition of the input is packed on its own, in one pass with a bounded pool of waiting
examples: no rows are shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tokens import Encoder, read_ranks

END_ID = 1
ID_BYTES = 4
#: Examples that wait for a fitting sequence in each task.
POOL = 512
BYTES_AT_ONCE = 1 << 22
#: Sequence numbers that a partition has for itself, as a power of two.
PARTITION_BITS = 36


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Packs the examples of one partition; pieces go to ``put(key, start, length, ids, size, sequence, offset)``."""

    def __init__(self, limits: Limits, put: Callable[..., None], first_sequence: int = 0):
        self.limits, self.put, self.sequence = limits, put, first_sequence
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        # Needs of the waiting examples in tokens, segments and loss-bearing tokens; a free place needs none.
        self.needs = np.zeros((POOL, 3), np.int64)
        self.waiting: list[tuple | None] = [None] * POOL
        self.free = list(range(POOL))

    def add(self, key: object, ids: bytes, bears_loss: bool) -> None:
        """Take one example; all its tokens bear loss or none does."""
        size, start = len(ids) // ID_BYTES, 0
        most = min(self.limits.tokens, self.limits.loss_tokens) if bears_loss else self.limits.tokens
        while size - start >= most:
            self.put(key, start, most, ids[start * ID_BYTES : (start + most) * ID_BYTES], size, self.sequence, 0)
            self.sequence, start = self.sequence + 1, start + most
        if start < size:
            if not self.free:
                self._fill(self.limits.tokens)
            at = self.free.pop()
            self.waiting[at] = (key, ids, start, size)
            self.needs[at] = size - start, 1, (size - start) * bears_loss

    def _fill(self, capacity: int) -> None:
        """Build one sequence of at most ``capacity`` tokens from the waiting examples."""
        left = np.array([capacity, self.limits.segments, self.limits.loss_tokens])
        offset = 0
        while left[0] and left[1]:
            fits = (self.needs <= left).all(axis=1) & (self.needs[:, 0] > 0)
            if fits.any():
                gain = (self.needs / self.caps) @ (left / self.caps)
                at = int(np.argmax(np.where(fits, gain, -1)))
                length = int(self.needs[at, 0])
            else:
                # Nothing fits whole: cut the longest example that may still add tokens.
                room = np.where(self.needs[:, 2] > 0, min(left[0], left[2]), left[0]) * (self.needs[:, 0] > 0)
                at = int(np.lexsort((self.needs[:, 0], room))[-1])
                length = int(room[at])
                if not length:
                    break
            key, ids, start, size = self.waiting[at]
            self.put(key, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], size, self.sequence, offset)
            offset += length
            loss = length if self.needs[at, 2] else 0
            left -= (length, 1, loss)
            self.needs[at] -= (length, 0, loss)
            if self.needs[at, 0]:
                self.waiting[at] = (key, ids, start + length, size)
            else:
                self.needs[at], self.waiting[at] = 0, None
                self.free.append(at)
        self.sequence += 1

    def finish(self) -> None:
        """Pack everything that still waits."""
        while total := int(self.needs[:, 0].sum()):
            self._fill(min(self.limits.tokens, 1 << (total.bit_length() - 1)))


PIECES = "start long, length long, ids binary, ids_crc32 long, size long, sequence_id long, offset long"
NAMES = [field.split()[0] for field in PIECES.split(", ")]


def pack(examples: DataFrame, ranks: bytes, limits: Limits = Limits()) -> DataFrame:
    """One row per piece of the texts in ``examples`` (key, text, bears_loss).

    A text's tokens are its ids and then ``END_ID``; a null text has that id alone. Columns: key, start
    (tokens of the text before the piece), length, ids (packed little-endian 32-bit numbers), ids_crc32,
    size (tokens of the text), sequence_id, offset (tokens before the piece in its sequence).
    """
    end = np.array([END_ID], "<u4").tobytes()
    key_type = examples.schema["key"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, held = Encoder(ranks), [], 0

        def put(key, start, length, ids, size, sequence, offset):
            nonlocal held
            rows.append((key, start, length, ids, zlib.crc32(ids), size, sequence, offset))
            held += len(ids)

        packer = Packer(limits, put, TaskContext.get().partitionId() << PARTITION_BITS)

        def batch(schema: pa.DataType) -> pa.RecordBatch:
            types = [schema, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            out = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["key", *NAMES])
            rows.clear()
            return out

        kind = None
        for texts in batches:
            kind = texts.column(0).type
            for key, text, bears_loss in zip(*(c.to_pylist() for c in texts.columns), strict=True):
                packer.add(key, encoder.ids(text) + end, bool(bears_loss))
                if held >= BYTES_AT_ONCE:
                    yield batch(kind)
                    held = 0
        packer.finish()
        if rows:
            yield batch(kind)

    return examples.select("key", "text", "bears_loss").mapInArrow(pieces, f"key {key_type}, {PIECES}")


def pack_documents(docs: DataFrame, rank_file: str | None = None, limits: Limits = Limits(), bears_loss: Column | None = None) -> DataFrame:
    """Training sequences of ``docs`` (doc_id, text): one row per piece of a document.

    ``bears_loss`` says which rows' tokens count for the loss, for instance the assistant's turns of
    instruction data; all do by default. Repeated rows and null ids are packed like any others.
    """
    loss = F.lit(True) if bears_loss is None else F.coalesce(bears_loss, F.lit(False))
    examples = docs.select(F.col("doc_id").alias("key"), F.col("text").alias("text"), loss.alias("bears_loss"))
    return pack(examples, read_ranks(rank_file), limits).withColumnsRenamed({"key": "doc_id", "size": "doc_tokens"})
