"""Finding and removing passages of benchmark items in training texts.

A generalised suffix automaton of the items' words reads every document word by word and knows
at each word the longest stretch ending there that occurs in some item. Stretches as long as a
window (ten words, or a whole shorter item) are hits.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.sources.store import new_table_path, write_parquet

WINDOW = 10
# Words of items in one automaton; more items take further passes over the documents.
WORDS_PER_PASS = 500_000

# Words are runs of digits, ASCII letters (in lower case) and bytes of other characters.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


class ItemAutomaton:
    """Suffix automaton of several items' words, with the items of each window."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple] = []

    def _extend(self, last: int, code: int) -> int:
        q = self.next[last].get(code)
        if q is not None and self.length[q] == self.length[last] + 1:
            return q
        if q is not None:
            return self._split(last, code, q)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        p = last
        while p >= 0 and code not in self.next[p]:
            self.next[p][code] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][code]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, code, q)
        return new

    def _split(self, p: int, code: int, q: int) -> int:
        """The part of state ``q`` that is reached over ``p``, as a state of its own."""
        part = len(self.next)
        self.next.append(dict(self.next[q]))
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = part
        while p >= 0 and self.next[p].get(code) == q:
            self.next[p][code] = part
            p = self.link[p]
        return part

    def add(self, item, words: list[bytes]) -> None:
        codes = [self.codes.setdefault(w, len(self.codes)) for w in words]
        last = 0
        for c in codes:
            last = self._extend(last, c)
        if codes:
            self.items.append((item, codes))

    def _holding(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of a stretch in ``state``."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def finish(self) -> ItemAutomaton:
        """Note the items of each window once all are added."""
        self.whole: dict[int, set] = {}  # by state: items with this window
        self.short: dict[int, list] = {}  # by state: length and name of items below a window
        for item, codes in self.items:
            state = 0
            for i, c in enumerate(codes, 1):
                state = self.next[state][c]
                if i >= self.window:
                    self.whole.setdefault(self._holding(state, self.window), set()).add(item)
            if len(codes) < self.window:
                self.short.setdefault(self._holding(state, len(codes)), []).append((len(codes), item))
        # From each state, the nearest one of its suffixes that ends a short item.
        self.nearest = [-1] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[s] = s if s in self.short else self.nearest[self.link[s]]
        del self.items
        return self

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of hit words (end exclusive), in order, and the items whose windows occur."""
        follow, link, length, window = self.next, self.link, self.length, self.window
        nearest, short = self.nearest, self.short
        found: set = set()
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for i, c in enumerate(map(self.codes.get, words), 1):
            if c is None:
                state = matched = 0
                continue
            while state and c not in follow[state]:
                state = link[state]
                matched = length[state]
            if c not in follow[state]:
                continue
            state = follow[state][c]
            matched += 1
            if matched >= window:
                found |= self.whole[self._holding(state, window)]
                spans.append((i - window, i))
            s = nearest[state]
            while s > 0:
                for n, item in short[s]:
                    if n <= matched:
                        found.add(item)
                        spans.append((i - n, i))
                s = nearest[link[s]] if link[s] > 0 else -1
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def automata(benchmark: DataFrame, window: int = WINDOW):
    """Automata over all items with at most about ``WORDS_PER_PASS`` words each."""
    current, n = ItemAutomaton(window), 0
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    for item, text in items.toLocalIterator():
        words = words_of(text or "")
        if n and n + len(words) > WORDS_PER_PASS:
            yield current.finish()
            current, n = ItemAutomaton(window), 0
        current.add(item or "", words)
        n += len(words)
    yield current.finish()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per row of ``docs`` with its columns and a struct ``found``: ``n_words``,
    ``hits`` (runs of hit words by number, end exclusive) and ``items`` (ids, as strings, of the
    items with an occurring window). Null texts have no words; a null item id counts as "".
    A column that is already called ``found`` is replaced.
    """
    spark = docs.sparkSession
    found_type = "struct<n_words: bigint, hits: array<struct<start: bigint, stop: bigint>>, items: array<string>>"
    current = docs.withColumn("found", F.lit(None).cast(found_type))
    arrow_type = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.string()))])
    for i, automaton in enumerate(automata(benchmark, window)):
        if i:  # one automaton at a time in the workers' memory
            current = write_parquet(current, new_table_path(spark, "decontamination"))
        shared = spark.sparkContext.broadcast(automaton)

        def work(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            rows = []
            at = batch.schema.get_field_index("found")
            for text, before in zip(texts(batch.column("text")), batch.column(at).to_pylist()):
                words = words_of(text)
                spans, items = shared.value.hits(words)
                if before:
                    spans = merged(spans + [(h["start"], h["stop"]) for h in before["hits"]])
                    items |= set(before["items"])
                rows.append({"n_words": len(words), "hits": [{"start": a, "stop": b} for a, b in spans], "items": sorted(items)})
            return batch.set_column(at, "found", pa.array(rows, arrow_type))

        current = map_rows(current, work, current.schema)
    return current


def remove_contamination(docs: DataFrame, benchmark: DataFrame, coverage_limit: float = 0.5) -> DataFrame:
    """Documents without the benchmark's passages.

    Hit words go, with what stands between them; a document of which more than
    ``coverage_limit`` of the words are hit goes as a whole. Others stay as they are. A column
    ``n_chars``, if there is one, follows the text, and one called ``found`` is dropped.
    """
    found = find_contamination(docs, benchmark)
    hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    kept = found.where(hit <= coverage_limit * F.col("found.n_words"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        new = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            if found["hits"]:
                raw = text.encode("utf-8", "surrogatepass")
                places = [m.span() for m in _WORD.finditer(raw.translate(_LOWER))]
                parts, at = [], 0
                for h in found["hits"]:
                    parts.append(raw[at : places[h["start"]][0]])
                    at = places[h["stop"] - 1][1]
                text = b"".join([*parts, raw[at:]]).decode("utf-8", "surrogatepass")
            new.append(text)
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, pa.string()))

    cleaned = map_rows(kept, work, kept.schema).drop("found")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
