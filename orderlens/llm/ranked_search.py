"""The documents that match each of many queries best, by their terms; exact, with a dual-tree search.

A first pass over the texts counts the queries' terms in every document. The second searches: queries
and, piece by piece, documents each form a hierarchy of similar vectors, whose nodes hold the largest
value of every coordinate below them. The product of two nodes' maxima bounds the score of every query
with every document in them. Where it stays below the weakest k-th score that those queries have, the
whole pair of groups is passed over.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.sources.store import new_table_path, write_parquet

# Queries are searched in blocks of about this many terms, so that a block fits into every task.
TERMS_PER_BLOCK = 50_000
QUERIES_PER_LEAF, DOCUMENTS_PER_LEAF = 8, 32
# Numbers in one piece's table of documents and terms (16 MB), and documents in it at most.
PIECE_CELLS, PIECE_DOCUMENTS = 2_000_000, 2048
SKETCH = 16

# Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased.
_AS_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def split_terms(text: str) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode().translate(_AS_TERMS).split()


def _query_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [sorted({w for t in rows for w in split_terms(t or "")}) for rows in batch["texts"].to_pylist()]
    return batch_of(item=batch["item"], terms=pa.array(found, pa.list_(pa.binary())))


def count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and how often it has which of the ``known`` ones."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, ends, terms, counts = [], [0], [], []
        for text in texts(batch["text"]):
            words = split_terms(text)
            found = Counter(map(known.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            terms.extend(found)
            counts.extend(found.values())
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
        return batch_of(doc_id=batch["doc_id"], n=pa.array(sizes, pa.int64()), terms=lists[0], counts=lists[1])

    return map_rows(docs.select("doc_id", "text"), count, "doc_id long, n long, terms array<int>, counts array<int>")


def halves(sketch: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into two equally large groups, each nearer to one of two rows far apart."""
    own = sketch[rows]
    a = own[np.argmax(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    b = own[np.argmax(((own - a) ** 2).sum(axis=1))]
    rows = rows[np.argsort(own @ (b - a), kind="stable")]
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def sketch_rows(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sparse rows (sorted) folded into a few coordinates that keep similar ones close."""
    folded = np.zeros((n, SKETCH))
    signs = np.where(terms * 2654435761 & 1024, 1.0, -1.0)
    np.add.at(folded, (rows, terms * 40503 // 64 % SKETCH), signs * values)
    return folded / (np.linalg.norm(folded, axis=1, keepdims=True) + 1e-9)


@dataclass
class QueryNode:
    """Some queries, the terms that any of them has, and the largest weight of each."""

    queries: np.ndarray
    terms: np.ndarray
    largest: np.ndarray
    children: list[QueryNode]
    weights: np.ndarray | None  # of a leaf: terms by queries


def query_tree(queries: list[np.ndarray], weights: np.ndarray) -> QueryNode:
    """The hierarchy of queries, each given by its terms; ``weights`` are those of all terms."""
    owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    terms = np.concatenate(queries).astype("i8")
    sketch = sketch_rows(owner, terms, weights[terms], len(queries))

    def node(rows: np.ndarray) -> QueryNode:
        own = np.unique(np.concatenate([queries[r] for r in rows])).astype("i8")
        if len(rows) > QUERIES_PER_LEAF:
            return QueryNode(rows, own, weights[own], [node(half) for half in halves(sketch, rows)], None)
        table = np.zeros((len(own), len(rows)))
        for i, r in enumerate(rows):
            table[np.searchsorted(own, queries[r]), i] = weights[queries[r]]
        return QueryNode(rows, own, weights[own], [], table)

    return node(np.arange(len(queries)))


@dataclass
class DocumentNode:
    """Some documents (places from ``start`` to ``stop``) and the largest value of each term."""

    start: int
    stop: int
    largest: np.ndarray
    children: list[DocumentNode]


class TopDocuments:
    """The best ``k`` documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k))
        self.ids = np.zeros((queries, k), "i8")

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        best = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[query], self.ids[query] = scores[best], ids[best]


def document_tree(table: np.ndarray, sketch: np.ndarray, group: np.ndarray, start: int, order: list[np.ndarray]) -> DocumentNode:
    """The hierarchy of a group of rows of ``table``; appends its leaves' rows to ``order``."""
    stop = start + len(group)
    if len(group) <= DOCUMENTS_PER_LEAF:
        order.append(group)
        return DocumentNode(start, stop, table[group].max(axis=0), [])
    first, second = halves(sketch, group)
    below = [document_tree(table, sketch, first, start, order), document_tree(table, sketch, second, start + len(first), order)]
    return DocumentNode(start, stop, np.maximum(below[0].largest, below[1].largest), below)


@dataclass
class Piece:
    """Some documents' values by term, their rows in the order of the hierarchy, and their ids."""

    table: np.ndarray
    order: np.ndarray
    ids: np.ndarray


def visit(top: TopDocuments, piece: Piece, queries: QueryNode, documents: DocumentNode, bound: float) -> int:
    """Offer the documents of one node to the queries of another, unless ``bound`` shows that none
    can win; returns the pairs of leaves that were scored."""
    # Documents with the k-th score itself may still win by their id; a score of 0 never counts.
    if bound < max(1.0, top.scores[queries.queries, -1].min()):
        return 0
    if queries.children or documents.children:
        pairs = [(q, d) for q in queries.children or [queries] for d in documents.children or [documents]]
        bounds = [float(q.largest @ d.largest[q.terms]) for q, d in pairs]
        return sum(visit(top, piece, *pairs[i], bounds[i]) for i in np.argsort(bounds)[::-1])
    rows = piece.order[documents.start : documents.stop]
    scores = piece.table[rows[:, None], queries.terms] @ queries.weights
    good = (scores >= top.scores[queries.queries, -1]) & (scores > 0)
    for i in np.flatnonzero(good.any(axis=0)):
        top.offer(queries.queries[i], scores[good[:, i], i], piece.ids[rows[good[:, i]]])
    return 1


def search_piece(top: TopDocuments, root: QueryNode, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, dims: int) -> int:
    """Offer a piece of documents to all queries; returns the pairs of leaves that were scored.

    All values are whole numbers and their sums stay below 2 ** 53, so doubles hold them exactly.
    """
    table = np.zeros((len(ids), dims))
    table[rows, terms] = values
    order: list[np.ndarray] = []
    documents = document_tree(table, sketch_rows(rows, terms, values, len(ids)), np.arange(len(ids)), 0, order)
    return visit(top, Piece(table, np.concatenate(order), ids), root, documents, math.inf)


def search(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """``query, doc_id, score``: each task's best ``k`` documents for each query."""
    dims = len(weights)
    piece = max(DOCUMENTS_PER_LEAF, min(PIECE_DOCUMENTS, PIECE_CELLS // dims))
    root = query_tree(queries, weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = TopDocuments(len(queries), k)
        for whole in batches:
            for start in range(0, whole.num_rows, piece):
                batch = whole.slice(start, piece)
                rows = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy(zero_copy_only=False))
                terms = batch["terms"].flatten().to_numpy().astype("i8")
                times = batch["counts"].flatten().to_numpy().astype("i8")
                damping = 10 + 90 * batch["n"].to_numpy() * documents // length
                values = 1_000_000_000 * times // (1000 * times + 8 * damping[rows])
                search_piece(top, root, batch["doc_id"].to_numpy(), rows, terms, values.astype("f8"), dims)
        query, place = np.nonzero(top.scores)
        yield batch_of(query=pa.array(query, pa.int32()), doc_id=pa.array(top.ids[query, place]), score=pa.array(top.scores[query, place].astype("i8")))

    return vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of ``docs`` (doc_id, text) that score
    highest for each of ``items`` (item_id, text), fewer where fewer score above 0.

    A term counts by how few documents have it, and in a document by how often it occurs there,
    less so in long ones. All in whole numbers, so results are the same on every cluster; equal
    scores rank by doc_id. Rows with the same item_id are one item with the terms of all; an item
    without terms has no rows. Null texts have no terms. Documents without an id count in the
    statistics but are never returned, and rows with the same doc_id are ranked one by one. Other
    columns of either table are ignored. An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    grouped = items.groupBy(F.col("item_id").alias("item")).agg(F.collect_list("text").alias("texts"))
    item_type = grouped.schema["item"].dataType.simpleString()
    wanted = map_rows(grouped, _query_terms, f"item {item_type}, terms array<binary>").where("size(terms) > 0")
    wanted = write_parquet(wanted, new_table_path(spark, "search_items"))
    total = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // TERMS_PER_BLOCK)
    found = spark.createDataFrame([], f"item {item_type}, doc_id long, score long")
    for b in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).collect()
        known = {t: i for i, t in enumerate(sorted({bytes(t) for r in block for t in r["terms"]}))}
        if not known:
            continue
        vectors = write_parquet(count_terms(docs, known), new_table_path(spark, "search_vectors"))
        documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = np.zeros(len(known))
        for term, count in having:
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
        if not having:
            continue
        queries = [np.array([known[bytes(t)] for t in r["terms"]]) for r in block]
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(block)], f"query int, item {item_type}")
        best = search(vectors, queries, weights, documents, length, k)
        found = found.unionByName(best.join(names, "query").select("item", "doc_id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")
