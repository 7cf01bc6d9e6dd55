"""Removing passages that an earlier document already has, by sorting suffixes.

Only suffixes that begin alike can share a passage, so each 50-byte window is dealt by its anchor,
the 20 bytes in it with the smallest hash. Short marks of all anchors are compared first: windows
move to the task of their anchor only where two documents have it. There they are sorted deep and
shallow: by their first 16 bytes as two keys, and groups that are still tied by a blind trie, which
looks only at the bytes where a group branches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.sources.store import new_table_path, write_parquet

LENGTH = 50
ANCHOR = 20
_BASE = 0x9E3779B97F4A7C15
# Windows sorted at a time.
WINDOWS_AT_ONCE = 400_000


def _hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A hash of every stretch of ``length`` bytes, made of hashes of 1, 2, 4, ... bytes."""
    sums, size, done = raw.astype("u8") + np.uint64(1), 1, 0
    while True:
        if length & size:
            rest = sums[done:]
            whole = whole[: len(rest)] * np.uint64(pow(_BASE, size, 2**64)) + rest if done else sums
            done += size
        if done == length:
            return whole
        sums = sums[:-size] * np.uint64(pow(_BASE, size, 2**64)) + sums[size:]
        size *= 2


def anchored_runs(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of the runs of windows that share an anchor."""
    if len(raw) < LENGTH:
        return np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8")
    hashes = _hashes(raw, ANCHOR)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_BASE)
    hashes ^= hashes >> np.uint64(29)
    # The smallest of the 31 hashes in each window, by doubling too.
    least = hashes
    for n in (1, 2, 4, 8):
        least = np.minimum(least[:-n], least[n:])
    least = np.minimum(least[:-15], least[15:])
    cuts = np.flatnonzero(least[1:] != least[:-1])
    first = np.concatenate([[0], cuts + 1])
    return least[first], first, np.append(cuts, len(least) - 1)


def _marks(anchors: np.ndarray) -> np.ndarray:
    """32 bits of each anchor; smallest hashes begin alike, so they are mixed once more."""
    return ((anchors * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype("u4")


def sorted_groups(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows together, and the number of each ordered row's group."""
    keys = np.ascontiguousarray(windows[:, :16]).view(">u8")
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    group = np.concatenate([[0], np.cumsum((ordered[1:] != ordered[:-1]).any(1))])
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    while len(tied):
        rows, own = windows[order[tied]], group[tied]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        inner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(own)]))
        differs = rows != rows[starts][inner]
        first = np.where(differs.any(1), differs.argmax(1), LENGTH)
        branch = np.minimum.reduceat(first, starts)[inner]  # where the group's trie branches
        open_ = branch < LENGTH
        tied, rows, own, branch = tied[open_], rows[open_], own[open_], branch[open_]
        if not len(tied):
            break
        byte = rows[np.arange(len(rows)), branch]
        turn = np.lexsort((byte, own))
        order[tied] = order[tied][turn]
        own, byte = own[turn], byte[turn]
        fresh = np.concatenate([[True], (own[1:] != own[:-1]) | (byte[1:] != byte[:-1])])
        group[tied] = group.max() + np.cumsum(fresh)
    return order, group


def _removed(rows: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """Doc, part, start and stop of the stretches of each slice that a smaller doc has.

    However many windows the slices have, about ``WINDOWS_AT_ONCE`` are sorted at a time: they are
    dealt into shares by a hash, and those of smaller docs come first, so that of the windows
    already seen only the first of each kind is kept.
    """
    rows = sorted(rows, key=lambda r: r[0])
    doc = np.array([r[0] for r in rows], "i8")
    sizes = np.array([len(r[3]) for r in rows])
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(r[3] for r in rows), "u1")
    windows = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)
    # The share of the window at each place; 0 where a window would run into the next slice.
    shares = min(-(-len(windows) // WINDOWS_AT_ONCE), 2**16 - 1)
    share = np.ones(len(windows), "u2")
    for a in range(0, len(windows) if shares > 1 else 0, WINDOWS_AT_ONCE):
        marks = _marks(_hashes(raw[a : a + WINDOWS_AT_ONCE + LENGTH - 1], LENGTH))
        share[a : a + len(marks)] = marks % np.uint32(shares) + 1
    for end in ends[:-1].tolist():
        share[end - LENGTH + 1 : end] = 0
    later = np.zeros(len(windows), bool)
    for n in range(1, shares + 1):
        places, seen = np.flatnonzero(share == n), np.empty(0, "i8")
        for a in range(0, len(places), WINDOWS_AT_ONCE):
            at = np.concatenate([seen, places[a : a + WINDOWS_AT_ONCE]])
            order, group = sorted_groups(windows[at])
            first = np.full(group.max() + 1, len(windows))
            np.minimum.at(first, group, at[order])
            own = doc[np.searchsorted(ends, at[order], "right")]
            later[at[order]] = doc[np.searchsorted(ends, first, "right")][group] < own
            seen = np.unique(first[first < len(windows)])
    hit = np.flatnonzero(later)
    if len(hit):
        cuts = np.flatnonzero(np.diff(hit) != 1)
        firsts, lasts = hit[[0, *(cuts + 1)]], hit[[*cuts, -1]]
        row = np.searchsorted(ends, firsts, "right")
        begins = (ends - sizes)[row]
        for i, a, b in zip(row.tolist(), (firsts - begins).tolist(), (lasts - begins).tolist()):
            own, part, start, _ = rows[i]
            yield own, part, start + a, start + b + LENGTH


def _merged(runs: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Start and stop of the stretches that sorted runs cover together."""
    merged: list[list[int]] = []
    for start, stop in runs:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _raw(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _shared_anchors(keyed: DataFrame) -> DataFrame:
    """``part`` and ``shared``: marks of the anchors that its documents share with others."""
    buckets = 2 * int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchored_runs(np.frombuffer(_raw(t), "u1"))[0]) for t in texts(batch.column("text"))]
            anchors = np.concatenate([np.empty(0, "u8"), *found])
            parts = np.repeat(batch.column("part").to_numpy().astype("u4"), np.array([len(f) for f in found], "i8"))
            bucket = (anchors % np.uint64(buckets)).astype("i4")
            order = np.argsort(bucket, kind="stable")
            marks, parts = _marks(anchors)[order], parts[order]
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            full = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            yield batch_of(
                bucket=pa.array([i for i, _, _ in full], pa.int32()),
                marks=pa.array([marks[a:b].tobytes() for _, a, b in full], pa.binary()),
                parts=pa.array([parts[a:b].tobytes() for _, a, b in full], pa.binary()),
            )

    def shared(marks: list[bytes], parts: list[bytes]) -> pa.RecordBatch:
        pairs = np.frombuffer(b"".join(marks), "u4").astype("u8") << np.uint64(32) | np.frombuffer(b"".join(parts), "u4")
        pairs = np.sort(pairs)
        # Each document has a mark once, so one that comes twice is shared, within a part too.
        same = (pairs[1:] >> np.uint64(32)) == (pairs[:-1] >> np.uint64(32))
        pairs = pairs[np.append(same, False) | np.append(False, same)] if len(pairs) else pairs
        part = (pairs & np.uint64(2**32 - 1)).astype("i8")
        order = np.argsort(part, kind="stable")
        part, mark = part[order], (pairs[order] >> np.uint64(32)).astype("u4")
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*starts[1:].tolist(), len(part)]
        return batch_of(part=pa.array(part[starts]), marks=pa.array([mark[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, marks, parts = None, [], []
        for batch in batches:
            for bucket, m, p in zip(*(batch.column(c).to_pylist() for c in ("bucket", "marks", "parts"))):
                if bucket != last and marks:
                    yield shared(marks, parts)
                    marks, parts = [], []
                last = bucket
                marks.append(m)
                parts.append(p)
        if marks:
            yield shared(marks, parts)

    marked = keyed.mapInArrow(mark, "bucket int, marks binary, parts binary")
    found = marked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "part long, marks binary")
    return found.groupBy("part").agg(F.collect_list("marks").alias("shared"))


_SLICE = "anchor long, doc long, part long, start long, stop long, bytes binary"
_RUN = "doc long, part long, start long, stop long"


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slices of texts around shared anchors.

    Of equal slices in a batch only the one of the smallest doc has ``bytes``; the others are
    repeats of it as a whole, and come as runs that are removed.
    """
    for batch in batches:
        raws = [_raw(t) for t in texts(batch.column("text"))]
        docs, parts = batch.column("doc").to_pylist(), batch.column("part").to_pylist()
        found, least = [], {}
        for i, (raw, marks) in enumerate(zip(raws, batch.column("shared").to_pylist())):
            anchors, first, last = anchored_runs(np.frombuffer(raw, "u1"))
            known = np.isin(_marks(anchors), np.frombuffer(b"".join(marks), "u4"))
            for anchor, a, b in zip(anchors[known].view("i8").tolist(), first[known].tolist(), (last[known] + LENGTH).tolist()):
                piece = raw[a:b]
                found.append((i, anchor, a, b, piece))
                if docs[i] < least.get(piece, (docs[i] + 1,))[0]:
                    least[piece] = (docs[i], i)
        rows, repeats = [], {}
        for i, anchor, a, b, piece in found:
            if least[piece][0] < docs[i]:
                repeats.setdefault(i, []).append((a, b))
            elif least[piece][1] == i or parts[least[piece][1]] != parts[i]:
                rows.append((anchor, docs[i], parts[i], a, b, piece))
        for i, runs in repeats.items():
            rows += [(parts[i], docs[i], parts[i], a, b, None) for a, b in _merged(runs)]
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ("anchor", "doc", "part", "start", "stop", "bytes")
        yield batch_of(**{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def _repeated_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The removed runs of slices that come sorted by anchor."""

    def batch(runs: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*runs)) or [()] * 4
        return batch_of(**{n: pa.array(c, pa.int64()) for n, c in zip(("doc", "part", "start", "stop"), columns)})

    held, group, windows, last = [], [], 0, None
    for found in batches:
        ready = []
        for anchor, doc, part, start, stop, piece in zip(*(found.column(i).to_pylist() for i in range(6))):
            if piece is None:
                ready.append((doc, part, start, stop))
                continue
            if anchor != last:
                if len(group) > 1:  # an anchor of one place repeats nothing
                    held += group
                    windows += sum(len(r[3]) - LENGTH + 1 for r in group)
                    if windows > WINDOWS_AT_ONCE:
                        ready += _removed(held)
                        held, windows = [], 0
                last, group = anchor, []
            group.append((doc, part, start, piece))
        yield batch(ready)
    held += group if len(group) > 1 else []
    if held:
        yield batch(list(_removed(held)))


def _whole_copies(keyed: DataFrame) -> DataFrame:
    """One run over each whole text that a document with a smaller doc has too."""
    hashed = keyed.select("doc", "part", F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("stop"), F.md5("text").alias("text_hash"))
    firsts = hashed.groupBy("text_hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    # Stored, so that adaptive execution can split the join where one text has very many copies.
    firsts = write_parquet(firsts.select("text_hash", "first"), new_table_path(keyed.sparkSession, "copied_texts"))
    return hashed.join(firsts, "text_hash").where("doc > first").select("doc", "part", "start", "stop")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes in ``raw``, ``removed`` runs and the bytes ``kept``.

    A byte goes if a 50-byte string over it also starts in a document with a smaller doc_id.
    ``removed`` lists start and stop of the maximal runs. Null texts are empty, a null doc_id
    counts as the smallest, and rows with the same doc_id leave each other alone.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("doc", F.coalesce("doc_id", F.lit(np.iinfo("i8").min)))
    # All joins deal the texts by part, a short number of each document, with all columns, so that they move once.
    keyed = keyed.withColumn("part", F.xxhash64("doc", "text").bitwiseAND(F.lit(2**32 - 1)))
    copies = _whole_copies(keyed)
    copied = copies.groupBy("part").agg(F.collect_set("doc").alias("copied"))
    is_copy = F.coalesce(F.array_contains("copied", F.col("doc")), F.lit(False))
    shared = _shared_anchors(keyed.join(copied, "part", "left").where(~is_copy).select(keyed.columns))
    slices = keyed.join(shared, "part").mapInArrow(_slices, _SLICE)
    runs = slices.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated_runs, _RUN)
    runs = runs.unionByName(copies.where(F.col("stop") >= LENGTH))
    found = runs.groupBy("part").agg(F.collect_list(F.struct("start", "stop", "doc")).alias("runs"))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        raws, removed, kept = [], [], []
        for text, doc, runs in zip(texts(batch.column("text")), batch.column("doc").to_pylist(), batch.column("runs").to_pylist()):
            raw = _raw(text)
            merged = _merged(sorted((r["start"], r["stop"]) for r in runs or () if r["doc"] == doc))
            ends = [0, *(stop for _, stop in merged)]
            starts = [*(start for start, _ in merged), len(raw)]
            raws.append(raw)
            removed.append([{"start": start, "stop": stop} for start, stop in merged])
            kept.append(b"".join(raw[a:b] for a, b in zip(ends, starts)))
        run = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return batch_of(doc_id=batch.column("doc_id"), raw=pa.array(raws, pa.binary()), removed=pa.array(removed, pa.list_(run)), kept=pa.array(kept, pa.binary()))

    return map_rows(keyed.join(found, "part", "left"), keep, "doc_id long, raw binary, removed array<struct<start: bigint, stop: bigint>>, kept binary")
