"""Packing documents into training sequences of a fixed length.

Hierarchical residual packing: every task packs its share of the pieces by best fit and closes
the sequences that are nearly full. The emptiest ones go on as items of their own to fewer
tasks, which merge them by best fit again, until one task closes the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.llm.tokens import encoder
from orderlens.sources.store import new_table_path, write_parquet

# Pieces that one task packs; a task also hands on at most so many open sequences.
PIECES_PER_TASK = 50_000
OPEN_PER_TASK = 256


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``length`` where longer.

    Takes ``doc_id`` and ``text`` (null: empty) and returns doc_id, piece, start, length and
    ids (little-endian unsigned 32-bit). Every document has a piece, an empty one its end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, piece, ids = [], [], []
        for row, all_ids in enumerate(encoder(tokenizer).encode(texts(batch.column("text")))):
            all_ids += end
            for n, at in enumerate(range(0, len(all_ids), 4 * length)):
                rows.append(row)
                piece.append(n)
                ids.append(all_ids[at : at + 4 * length])
        number = np.array(piece, "i4")
        return batch_of(
            doc_id=batch.column("doc_id").take(pa.array(rows, pa.int32())),
            piece=pa.array(number),
            start=pa.array(number.astype("i8") * length),
            length=pa.array([len(i) // 4 for i in ids], pa.int64()),
            ids=pa.array(ids, pa.binary()),
        )

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_rows(slim, work, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place sizes, largest first, each where it leaves the least room.

    Returns each size's bin and its offset there, and the room left in each bin. ``with_room``
    has one bit for each amount of room that some open bin has, so that the tightest fit is its
    lowest bit from the size upwards.
    """
    bins, offsets = np.empty(len(sizes), "i8"), np.empty(len(sizes), "i8")
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room_of: list[int] = []
    with_room = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = with_room >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                with_room ^= 1 << room
        else:
            b, room = len(room_of), capacity
            room_of.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        room_of[b] = room = room - size
        if room:
            by_room[room].append(b)
            with_room |= 1 << room
    return bins, offsets, np.array(room_of, "i8")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose ``length`` is 1 to ``capacity``.

    The lengths in a sequence add up to at most ``capacity``, with offsets gapless from 0. Rows
    are told apart by place, so repeated rows and null ids are packed like any others; columns
    that are already called ``sequence_id`` or ``offset`` are replaced, and one called ``closed`` is
    dropped. No pieces: no rows.
    """
    spark = pieces.sparkSession
    first = pieces.drop("sequence_id", "offset").withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "closed": F.lit(False)}
    )
    current = write_parquet(first, new_table_path(spark, "packing"))
    schema, done, tasks = current.schema, [], None
    while True:
        waiting = current.where(~F.col("closed"))
        n = waiting.count()
        # Fewer tasks each time, so that the rounds end.
        tasks = max(1, min(math.ceil(n / PIECES_PER_TASK), tasks // 2 if tasks else n))
        last = tasks == 1

        def work(batches, last=last):
            held = [b for b in batches if b.num_rows]
            if not held:
                return
            table = pa.Table.from_batches(held)
            ids, at, lengths = (table.column(c).to_numpy() for c in ("sequence_id", "offset", "length"))
            items, item = np.unique(ids, return_inverse=True)
            bins, offsets, room = best_fit(np.bincount(item, lengths).astype("i8"), capacity)
            names = np.full(len(room), np.iinfo("i8").max)
            np.minimum.at(names, bins, items)  # a sequence is called after its first item
            closed = np.ones(len(room), bool)
            if not last:
                emptiest = np.argsort(-room, kind="stable")[:OPEN_PER_TASK]
                closed[emptiest[room[emptiest] > 0]] = False
            new = {"sequence_id": names[bins][item], "offset": at + offsets[item], "closed": closed[bins][item]}
            for name, values in new.items():
                table = table.set_column(table.schema.get_field_index(name), name, pa.array(values))
            yield from table.to_batches(max_chunksize=10_000)

        packed = waiting.repartition(tasks, "sequence_id").mapInArrow(work, schema)
        current = write_parquet(packed, new_table_path(spark, "packing"))
        done.append(current.where("closed"))
        if last:
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("closed")


def pack_documents(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Sequences of ``length`` tokens at most, as the pieces of documents that they consist of.

    Returns doc_id, piece, start, length, sequence_id, offset and ids (little-endian unsigned
    32-bit): the ids of a sequence's pieces, joined by ``offset``, are the sequence.
    """
    numbered = token_pieces(docs, tokenizer, length).withColumn("row", F.monotonically_increasing_id())
    # Token ids take more room than the texts did, unless they are compressed well.
    pieces = write_parquet(numbered, new_table_path(docs.sparkSession, "token_pieces"), compression="zstd")
    # Only the lengths go through the rounds of packing; the ids join their places at the end.
    placed = pack(pieces.drop("ids"), length)
    return placed.join(pieces.select("row", "ids"), "row").drop("row")
