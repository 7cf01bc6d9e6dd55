"""Documents that share most of their five-word shingles.

Texts that agree in a band of MinHash values are candidates. Their signatures are compared a few
values at a time, and a pair is dropped once the chance that its Jaccard similarity reaches the
threshold, given the values seen, falls below a tolerance. What remains ties texts to clusters,
inside which all pairs are verified exactly.

No list of pairs is ever made: tasks hold blocks of a bucket or cluster, and pass on the number
of links of each text and one edge to the first text that it hangs together with.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.sources.store import new_table_path, write_parquet

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
# A pair at the threshold shares one of the bands with probability 1 - (1 - 0.8^4)^24 > 0.999997.
BANDS, ROWS = 24, 4
SEEN_AT_ONCE = 16
# Texts in a block; larger buckets and clusters meet block by block.
BUCKET_BLOCK, CLUSTER_BLOCK = 100_000, 2_000

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, "u8") * np.uint64(2) + np.uint64(1)
_MIX = _rng.integers(1, 2**63, SHINGLE, "u8") * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Hashes of the distinct runs of five words; of fewer words, one of all. Words lie between blanks."""
    words = np.array([zlib.crc32(w) for w in text.encode("utf-8", "surrogatepass").split()], "u8") + np.uint64(1)
    if not len(words):
        return words
    n = min(SHINGLE, len(words))
    total = sum(words[i : len(words) - n + 1 + i] * _MIX[i] for i in range(n))
    return np.unique((total ^ (total >> np.uint64(29))) * _MIX[0] >> np.uint64(16))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a text's shingles, 32 bits each."""
    least = np.full(len(_FACTORS), 2**32 - 1, "u8")
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[i : i + 4096, None] * _FACTORS) >> np.uint64(32)).min(0))
    return least


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Numbers of values seen, and of matches a pair then needs to stay.

    The similarity's prior is uniform, and values are compared by one byte, which matches by
    chance once in 256.
    """
    s = np.linspace(0.0005, 0.9995, 1000)
    match = s + (1 - s) / 256
    out = []
    for n in range(SEEN_AT_ONCE, BANDS * ROWS + 1, SEEN_AT_ONCE):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(match) + (n - m) * np.log(1 - match)
        posterior = np.exp(logs - logs.max(1, keepdims=True))
        reach = posterior[:, s >= threshold].sum(1) / posterior.sum(1)
        out.append((n, int(np.argmax(reach >= tolerance))))
    return out


_NEEDED = least_matches()


def survivors(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places in ``others`` of the signatures that may reach the threshold with ``one``."""
    left, matches, before = np.arange(len(others)), 0, 0
    for n, needed in _NEEDED:
        matches = matches + np.count_nonzero(others[left, before:n] == one[before:n], axis=1)
        stay = matches >= needed
        left, matches, before = left[stay], matches[stay], n
        if not len(left):
            break
    return left


def first_connected(n: int, neighbours) -> np.ndarray:
    """For each of n texts, the first one it hangs together with.

    ``neighbours(i, left)`` gives the places in ``left`` of those linked to text i. Only texts
    not yet reached are compared, so a group of near copies takes few comparisons.
    """
    first, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            found = neighbours(reached.pop(), left)
            first[left[found]] = start
            reached += left[found].tolist()
            left = np.delete(left, found)
    return first


def in_blocks(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Rows of keys that occur more than once, with ``pair``, so that any two of a key meet.

    A key with up to ``block`` rows is one group. A larger one is cut into blocks by a hash, and
    there is a group for each pair of blocks; ``apart`` tells those of two different blocks.
    """
    sizes = rows.groupBy(key).count().where("count > 1").select(key, F.ceil(F.col("count") / block).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("text_id"), F.col("_blocks")).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("pair", F.least("_own", "_other").cast("long") * F.col("_blocks") + F.greatest("_own", "_other"))
        .withColumn("apart", F.col("_own") != F.col("_other"))
        .drop("_blocks", "_other")
    )


def _groups(batches, key: str):
    """Arrow tables with the rows of one key and pair each, from batches in their order."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        k, p = batch.column(key).to_numpy(), batch.column("pair").to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(k) != 0) | (np.diff(p) != 0)) + 1).tolist(), len(k)]
        for a, b in zip(cuts, cuts[1:]):
            if held and last != (k[a], p[a]):
                yield pa.Table.from_batches(held)
                held = []
            last = (k[a], p[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame) -> DataFrame:
    """The smallest text that each text of ``edges`` (text_id, other) is connected with.

    Every text takes over the smallest one among its neighbours, and then that one's, which
    halves distances in each round. Returns text_id and first.
    """
    spark = edges.sparkSession
    both = edges.unionByName(edges.select(F.col("other").alias("text_id"), F.col("text_id").alias("other"))).distinct()
    both = write_parquet(both, new_table_path(spark, "near_duplicates"))
    first = both.groupBy("text_id").agg(F.min("other").alias("other")).select("text_id", F.least("text_id", "other").alias("first"))
    first = write_parquet(first, new_table_path(spark, "near_duplicates"))
    while True:
        near = both.join(first.select(F.col("text_id").alias("other"), F.col("first").alias("theirs")), "other").groupBy("text_id").agg(F.min("theirs").alias("theirs"))
        lower = first.join(near, "text_id").select("text_id", F.col("first").alias("old"), F.least("first", "theirs").alias("first"))
        lower = write_parquet(lower, new_table_path(spark, "near_duplicates"))
        jump = lower.select(F.col("text_id").alias("first"), F.col("first").alias("next"))
        jumped = write_parquet(lower.join(jump, "first").select("text_id", "old", F.col("next").alias("first")), new_table_path(spark, "near_duplicates"))
        first = jumped.drop("old")
        if jumped.where("first <> old").isEmpty():
            return first


def _similar(hashes: list[np.ndarray]) -> np.ndarray:
    """Which texts reach the threshold with which, from exact counts of common shingles."""
    n, sizes = len(hashes), np.array([len(h) for h in hashes])
    row = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    common = np.zeros((n, n), "f4")
    # Shingles of many texts: products of 0/1 matrices.
    frequent = np.flatnonzero(count >= 16)
    place = np.full(len(count), -1)
    place[frequent] = np.arange(len(frequent))
    for at in range(0, len(frequent), 2048):
        here = (place[column] >= at) & (place[column] < at + 2048)
        has = np.zeros((n, min(2048, len(frequent) - at)), "f4")
        has[row[here], place[column[here]] - at] = 1
        common += has @ has.T
    # Shingles of few texts: each text with the next ones of the same shingle.
    rare = (count[column] > 1) & (count[column] < 16)
    order = np.argsort(column[rare], kind="stable")
    r, c = row[rare][order], column[rare][order]
    for step in range(1, 16):
        same = np.flatnonzero(c[step:] == c[:-step]) if len(c) > step else []
        if not len(same):
            break
        cell = r[same] * n + r[same + step]
        cells, times = np.unique(cell, return_counts=True)
        common[cells // n, cells % n] += times
        common[cells % n, cells // n] += times
    return common >= THRESHOLD * (sizes[:, None] + sizes[None] - common) - 1e-3


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class and number of links of each document.

    Takes ``doc_id`` and ``text``; returns doc_id, text_key (a hash of the text), class_id (the
    smallest doc_id among all documents that it is linked to, directly or over others) and
    n_links (other documents with a similarity of 0.8 or more). Equal texts are always linked,
    null and empty ones included; otherwise texts without words have no links.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [minhash(h) if len(h := shingles(t)) else None for t in texts(batch.column("text"))]
        bands = [None if v is None else (v.reshape(BANDS, ROWS) * _FACTORS[:ROWS]).sum(1, dtype="u8") * np.uint64(31) + np.arange(BANDS, dtype="u8") for v in values]
        return batch_of(
            doc_id=batch.column("doc_id"),
            text_key=batch.column("text_key"),
            bands=pa.array([None if b is None else b.view("i8") for b in bands], pa.list_(pa.int64())),
            signature=pa.array([None if v is None else v.astype("u1").tobytes() for v in values], pa.binary()),
        )

    signed = write_parquet(map_rows(slim, sign, "doc_id long, text_key string, bands array<long>, signature binary"), new_table_path(spark, "near_duplicates"))
    distinct = signed.groupBy("text_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature"))
    distinct = write_parquet(distinct.withColumn("text_id", F.monotonically_increasing_id()), new_table_path(spark, "near_duplicates"))

    buckets = in_blocks(distinct.select("text_id", F.explode("bands").alias("bucket")), "bucket", BUCKET_BLOCK)
    candidates = buckets.select("bucket", "pair", "text_id").join(distinct.select("text_id", "signature"), "text_id")

    def prune(batches):
        for group in _groups(batches, "bucket"):
            ids = group.column("text_id").to_numpy()
            signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), "u1").reshape(len(ids), -1)
            first = first_connected(len(ids), lambda i, left, signs=signs: survivors(signs[i], signs[left]))
            tied = np.flatnonzero(first != np.arange(len(ids)))
            if len(tied):
                yield batch_of(text_id=pa.array(ids[tied]), other=pa.array(ids[first[tied]]))

    ordered = candidates.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    clusters = components(ordered.mapInArrow(prune, "text_id long, other long").distinct())

    members = clusters.join(distinct.select("text_id", "text_key", "least", "copies"), "text_id")
    # One document with each text: its shingles are taken again rather than kept for all.
    whole = slim.join(members, (slim.text_key == members.text_key) & slim.doc_id.eqNullSafe(members.least)).select("text_id", "first", "copies", "text")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [shingles(t).tobytes() for t in texts(batch.column("text"))]
        return batch_of(text_id=batch.column("text_id"), cluster=batch.column("first"), copies=batch.column("copies"), shingles=pa.array(hashes, pa.binary()))

    cut_up = write_parquet(map_rows(whole, cut, "text_id long, cluster long, copies long, shingles binary").dropDuplicates(["text_id"]), new_table_path(spark, "near_duplicates"))

    def verify(batches):
        for group in _groups(batches, "cluster"):
            ids, own, copies = (group.column(c).to_numpy() for c in ("text_id", "_own", "copies"))
            linked = _similar([np.frombuffer(s, "u8") for s in group.column("shingles").to_pylist()])
            np.fill_diagonal(linked, False)
            first = first_connected(len(ids), lambda i, left, linked=linked: np.flatnonzero(linked[i, left]))
            if group.column("apart")[0].as_py():  # pairs inside a block are counted where it meets itself
                linked &= own[:, None] != own[None]
            yield batch_of(text_id=pa.array(ids), other=pa.array(ids[first]), links=pa.array((linked @ copies.astype("f8")).astype("i8")))

    blocks = in_blocks(cut_up.select("text_id", "cluster"), "cluster", CLUSTER_BLOCK).join(cut_up.drop("cluster"), "text_id")
    blocks = blocks.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
    verified = write_parquet(blocks.select("cluster", "pair", "apart", "_own", "text_id", "copies", "shingles").mapInArrow(verify, "text_id long, other long, links long"), new_table_path(spark, "near_duplicates"))
    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    classes = components(verified.where("text_id <> other").select("text_id", "other"))

    placed = distinct.select("text_id", "text_key", "least", "copies").join(links, "text_id", "left").join(classes, "text_id", "left")
    placed = placed.withColumn("first", F.coalesce("first", "text_id"))
    least = placed.groupBy("first").agg(F.min("least").alias("class_id"))
    per_text = placed.join(least, "first").select("text_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key").join(per_text, "text_key").select("doc_id", "text_key", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest id of each class, one row of it."""
    found = near_duplicates(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.md5(F.coalesce("text", F.lit(""))))
    rows = keyed.join(kept, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.drop("_id", "_key").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
