"""Token ids of a corpus in compressed files that can be searched without unpacking.

A shard's ids are kept as a wavelet matrix: one plane of bits for each binary digit, where each
plane orders the ids by the digits before it, with counts of ones at every 512 bits. That gives
the id at a place, how often an id occurs before a place, and where its n-th occurrence is.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, texts
from orderlens.llm.tokens import encoder

BLOCK = 512
TOKENS_PER_SHARD = 1_000_000
_HEAD = struct.Struct("<4sQIB")  # mark, tokens, documents, planes


class WaveletMatrix:
    """A sequence of small unsigned integers as planes of bits, highest digit first."""

    def __init__(self, n: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.n, self.planes, self.ones = n, planes, ones
        # Ids with a 0 in a plane come first in the next one, so ones start after the zeros.
        self.zeros = [n - int(o[-1]) for o in ones]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        values = values.astype("u2" if values.max(initial=0) < 2**16 else "u4")  # half the memory to move
        for digit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            bits = (values >> digit) & 1 != 0
            planes.append(np.packbits(bits, bitorder="little"))
            padded = np.zeros(-(-len(bits) // BLOCK) * BLOCK, bool)
            padded[: len(bits)] = bits
            ones.append(np.concatenate([[0], np.cumsum(np.count_nonzero(padded.reshape(-1, BLOCK), axis=1))]).astype("<u4"))
            values = np.concatenate([values[~bits], values[bits]])
        return cls(len(values), planes, ones)

    def _bit(self, plane: int, i: int) -> int:
        return int(self.planes[plane][i >> 3]) >> (i & 7) & 1

    def _ones_before(self, plane: int, i: int) -> int:
        block = i // BLOCK
        part = np.unpackbits(self.planes[plane][block * BLOCK // 8 : (i + 7) // 8], bitorder="little")
        return int(self.ones[plane][block]) + int(part[: i - block * BLOCK].sum())

    def _down(self, plane: int, i: int, bit: int) -> int:
        ones = self._ones_before(plane, i)
        return self.zeros[plane] + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The value at place ``i``."""
        value = 0
        for plane in range(len(self.planes)):
            bit = self._bit(plane, i)
            value, i = value << 1 | bit, self._down(plane, i, bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for plane in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - plane) & 1
            start, end = self._down(plane, start, bit), self._down(plane, end, bit)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before place ``end`` (default: in all)."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def locate(self, value: int, nth: int) -> int:
        """The place of the ``nth`` occurrence (from 0) of ``value``; IndexError beyond the last."""
        if not 0 <= nth < self.count(value):
            raise IndexError(nth)
        low, high = 0, self.n - 1  # the first place up to which there are more than nth
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle + 1) > nth else (middle + 1, high)
        return low

    def values(self) -> np.ndarray:
        """All values, read from the lowest plane upwards."""
        out = np.zeros(self.n, "u2" if len(self.planes) <= 16 else "u4")
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~bits] = out[:zeros]
            above[bits] = out[zeros:] | (1 << digit)
            out = above
        return out.astype("<u4")


def shard_bytes(doc_ids: list[int | None], lengths: list[int], tokens: np.ndarray) -> bytes:
    """One shard file: head, documents' ids, which of them are null, lengths, and the planes."""
    matrix = WaveletMatrix.build(tokens)
    parts = [
        _HEAD.pack(b"WVM1", matrix.n, len(doc_ids), len(matrix.planes)),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], "u1").tobytes(),
        np.array(lengths, "<u4").tobytes(),
    ]
    for plane, ones in zip(matrix.planes, matrix.ones):
        parts += [plane.tobytes(), ones.tobytes()]
    return b"".join(parts)


def open_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Documents' ids and lengths, and the tokens, of a shard file."""
    mark, n, docs, planes = _HEAD.unpack_from(data)
    if mark != b"WVM1":
        raise ValueError("not a shard file")
    at = _HEAD.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, count, at)
        at += values.nbytes
        return values

    ids, null, lengths = take("<i8", docs), take("u1", docs), take("<u4", docs)
    both = [(take("u1", -(-n // 8)), take("<u4", -(-n // BLOCK) + 1)) for _ in range(planes)]
    return [None if x else int(i) for i, x in zip(ids, null)], lengths, WaveletMatrix(n, [p for p, _ in both], [o for _, o in both])


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts in ascending ``doc_id`` order and write them as shard files to ``path``.

    ``end_id`` follows each document. Null ids come first and null texts are empty; rows with
    one id are ordered by a hash of their text. A shard closes after ``TOKENS_PER_SHARD``. The
    files' bytes are stored as rows of a Parquet table, which any store that Spark writes to
    can hold; ``part`` and ``earlier``, the
    tokens before it in that part, give their order.
    """
    end = np.array([end_id], "<u4").tobytes()

    def work(batches):
        from pyspark import TaskContext

        part, earlier = TaskContext.get().partitionId(), 0
        ids, lengths, tokens, held = [], [], [], 0

        def close():
            data = shard_bytes(ids, lengths, np.frombuffer(b"".join(tokens), "<u4"))
            return batch_of(part=pa.array([part], pa.int32()), earlier=pa.array([earlier], pa.int64()), n_tokens=pa.array([held], pa.int64()), data=pa.array([data], pa.binary()))

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                for doc_id, coded in zip(piece.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts(piece.column("text")))):
                    ids.append(doc_id)
                    lengths.append(len(coded) // 4 + 1)
                    tokens += [coded, end]
                    held += lengths[-1]
                    if held >= TOKENS_PER_SHARD:
                        yield close()
                        earlier += held
                        ids, lengths, tokens, held = [], [], [], 0
        if ids:
            yield close()

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tie = F.xxhash64("text")
    ordered = slim.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    shards = ordered.mapInArrow(work, "part int, earlier long, n_tokens long, data binary")
    shards.write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shard files at ``path``: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers with the end id last.
    """
    files = spark.read.parquet(path)
    before, total = {}, 0  # tokens before each part, of which there is one for each task that wrote
    for part, n in sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before[part], total = total, total + n

    def work(batches):
        for batch in batches:
            for part, earlier, data in zip(batch.column("part").to_pylist(), batch.column("earlier").to_pylist(), batch.column("data")):
                ids, lengths, matrix = open_shard(data.as_py())
                tokens, ends = matrix.values(), np.cumsum(lengths, dtype="i8")
                begins = ends - lengths
                raw = tokens.tobytes()
                yield batch_of(
                    doc_id=pa.array(ids, pa.int64()),
                    start=pa.array(begins + earlier + before[part]),
                    n_tokens=pa.array(lengths.astype("i8")),
                    ids=pa.array([raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                )

    return files.select("part", "earlier", "data").mapInArrow(work, "doc_id long, start long, n_tokens long, ids binary")
