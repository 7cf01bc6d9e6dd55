"""Toxicity scores that see through disguised words.

Leetspeak, letters set apart and drawn-out letters are taken as noise on a channel. Each odd
token becomes a lattice of the letters its signs may stand for, and Viterbi decoding picks the
likeliest word under a character model of the whole corpus that favours known words; between letters set apart it also
decides where a word ends. A logistic model over words and
their beginnings then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.sources.store import new_table_path, write_parquet

# Labelled documents that the model is fitted on at most, and the features it keeps.
TRAINING_DOCUMENTS = 20_000
FEATURES = 4_000
LEAST_DOCUMENTS = 4  # with a feature
# Deviations between a feature's share of toxic documents and the usual one; among a million
# features without a meaning, a few dozen get that far.
LEAST_GAP = 4.0

# Signs and the letters they stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
# Costs, as logarithms, of a sign for a letter, a sign put in between, and a letter drawn out.
_SWAPPED, _PUT_IN, _DRAWN_OUT, _DOUBLE = -2.0, -5.0, -0.5, -1.5
_KNOWN = 2.5  # gain of each letter of a known word after its first
KNOWN_WORDS = 50_000

_LETTERS = re.compile(r"[^\W\d_]+")
_LONG_RUN = re.compile(r"(.)\1\1+")
_APART = re.compile(r"(?<!\S)\S(?:[ .*_-]\S){2,}(?!\S)")
LETTER_CLASSES = 28  # between words, a to z, any other letter


def _class_of_byte(b: int) -> int:
    """a to z in either case: 1 to 26; first byte of another character: 27; inner byte: dropped."""
    if 65 <= b <= 90 or 97 <= b <= 122:
        return (b | 32) - 96
    return 27 if b >= 0xC3 else 0 if b < 128 else 255


_CLASSES = np.array([_class_of_byte(b) for b in range(256)], "u1")


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, from counts over all documents."""

    def count(batches):
        total = np.zeros(LETTER_CLASSES**3, "i8")
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                joined = f"  {'  '.join(texts(batch.column('text').slice(start, 200)))} "
                c = _CLASSES[np.frombuffer(joined.encode("utf-8", "surrogatepass"), "u1")]
                c = c[c != 255].astype("i4")
                total += np.bincount((c[:-2] * LETTER_CLASSES + c[1:-1]) * LETTER_CLASSES + c[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield batch_of(at=pa.array(at), n=pa.array(total[at]))

    counts = np.zeros(LETTER_CLASSES**3)
    for at, n in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    cube = counts.reshape((LETTER_CLASSES,) * 3)
    pair = cube.sum(0) + 0.5
    lower = pair / pair.sum(1, keepdims=True)  # a letter after one other
    return np.log((cube + 5 * lower[None]) / (cube.sum(2, keepdims=True) + 5))


def _letter_class(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27 if c else 0


# Tokens that a worker remembers the features of, and those that it remembers decoded: about 30 MB.
REMEMBERED, REMEMBERED_DECODED = 100_000, 30_000


class Restorer:
    """Restores disguised words under a letter model and a list of known words."""

    def __init__(self, model: np.ndarray, known: list[str] = ()):
        self.model = model
        self.known = set(known)
        self.beginnings = {w[:n] for w in self.known for n in range(len(w) + 1)}
        self.decoded: dict[str, list[str]] = {}

    def __getstate__(self):
        return self.__dict__ | {"decoded": {}}

    def decode(self, token: str) -> list[str]:
        """The likeliest words behind a lower-case token; letters as they stand cost nothing.

        Only a blank in the token may end a word, and need not.
        """
        # By the last two letters and the word so far while a known one begins like it: score and
        # all letters, each with those before it.
        paths: dict[tuple, tuple[float, tuple]] = {("", "", ""): (0.0, ())}
        log = self.model
        before = ""

        def ended(a, b, begun):
            gain = _KNOWN * (len(begun) - 1) if begun in self.known else 0.0
            return gain + log[_letter_class(a), _letter_class(b), 0]

        for sign in token:
            longer: dict[tuple, tuple[float, tuple]] = {}

            def keep(state, score, letters):
                if state not in longer or score > longer[state][0]:
                    longer[state] = (score, letters)

            options = [(sign, 0.0)] if sign.isalpha() else [(c, _SWAPPED) for c in LOOKALIKES.get(sign, "")]
            for (a, b, begun), (score, letters) in paths.items():
                if sign == " ":
                    keep((a, b, begun), score, letters)
                    if b:
                        keep((b, "", ""), score + ended(a, b, begun), (letters, " "))
                    continue
                for letter, cost in options:
                    again = _DOUBLE if letter == b and sign == before else 0.0
                    word = begun + letter if begun is not None and begun + letter in self.beginnings else None
                    keep((b, letter, word), score + cost + again + log[_letter_class(a), _letter_class(b), _letter_class(letter)], (letters, letter))
                if not sign.isalpha():
                    keep((a, b, begun), score + _PUT_IN, letters)
                elif b and sign in (before, b):
                    keep((a, b, begun), score + _DRAWN_OUT, letters)
            paths, before = longer, sign
        letters = max(((score + ended(*state), letters) for state, (score, letters) in paths.items()), key=lambda p: p[0])[1]
        found = []
        while letters:
            letters, letter = letters
            found.append(letter)
        return "".join(reversed(found)).split()

    def words(self, token: str) -> list[str]:
        """The words of a lower-case token between blanks, or of letters set apart by blanks."""
        # Signs that may stand for letters stay, also at the edges.
        core = token.strip("#%&*.,;:?\"')[]{}<>-_=/\\~`^")
        plain = [] if " " in core else _LETTERS.findall(core)
        if not core or core.isalpha() and not _LONG_RUN.search(core):
            return plain
        core = _LONG_RUN.sub(r"\1\1\1", core)
        if core not in self.decoded:
            if len(self.decoded) > REMEMBERED_DECODED:
                self.decoded.clear()
            self.decoded[core] = self.decode(core)
        return plain + self.decoded[core]


def features_of(word: str) -> list[str]:
    """A word as a whole, and its beginnings of three to eight letters."""
    return [word + " ", *(word[:n] for n in range(3, min(len(word), 8) + 1))]


class ToxicityModel:
    """Weights of words and beginnings, on restored texts."""

    def __init__(self, restorer: Restorer, names: list[str], weights: np.ndarray, bias: float):
        self.restorer, self.bias = restorer, bias
        self.number = {name: i for i, name in enumerate(names)}
        self.weights = weights
        self.known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def _features(self, token: str) -> tuple[int, ...]:
        found = self.known.get(token)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            names = (f for w in self.restorer.words(token) for f in features_of(w))
            found = self.known[token] = tuple({self.number[f] for f in names if f in self.number})
        return found

    def features(self, text: str) -> list[int]:
        """Numbers of the model's features that ``text`` has."""
        found: set[int] = set()
        for token in tokens_of(text):
            found.update(self._features(token))
        return sorted(found)

    def score(self, text: str) -> float:
        x = self.bias + float(self.weights[self.features(text)].sum())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def tokens_of(text: str) -> set[str]:
    """Distinct lower-case tokens, and each row of letters that stand apart, with blanks between."""
    text = text.lower()
    return {*text.split(), *(" ".join(m[0][::2]) for m in _APART.finditer(text))}


def fit(rows: list[tuple[list[int], int]], n: int) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features with a penalty on large weights."""
    y = np.array([label for _, label in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    column = np.array([f for fs, _ in rows for f in fs], int)
    weights, bias = np.zeros(n), math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    scale, bias_scale = np.full(n, 1e-8), 1e-8
    for _ in range(300):  # steps sized by each weight's own past slopes
        x = np.bincount(row, weights[column], len(rows)) + bias
        gap = (1 / (1 + np.exp(-np.clip(x, -30, 30))) - y) / len(y)
        slope = np.bincount(column, gap[row], n) + 1e-4 * weights
        scale, bias_scale = scale + slope**2, bias_scale + gap.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(scale)
        bias -= 0.3 * gap.sum() / math.sqrt(bias_scale)
    return weights, float(bias)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents labelled ``toxic`` (0 or 1), at most ``TRAINING_DOCUMENTS``.

    The documents come by a hash of their id, whatever their order. Labels without a document,
    and null labels, don't count. Without both labels there is nothing to tell texts apart by,
    and every score is the share of toxic documents.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = write_parquet(sample, new_table_path(spark, "toxicity"))
    words = sample.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).groupBy("word").count()
    words = words.where((F.col("count") >= LEAST_DOCUMENTS) & F.length("word").between(2, 40)).orderBy(F.desc("count"), "word").limit(KNOWN_WORDS)
    restorer = Restorer(letter_model(docs), [r["word"] for r in words.collect()])
    shared = spark.sparkContext.broadcast(restorer)

    def count(batches):
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(texts(batch.column("text")), batch.column("toxic").to_pylist()):
                seen[toxic > 0].update({f for t in tokens_of(text) for w in shared.value.words(t) for f in features_of(w)})
        names = list(seen[0] | seen[1])
        yield batch_of(name=pa.array(names, pa.string()), clean=pa.array([seen[0][n] for n in names], pa.int64()), toxic=pa.array([seen[1][n] for n in names], pa.int64()))

    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = sample.mapInArrow(count, "name string, clean long, toxic long").groupBy("name").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # How far a feature's documents are from the usual share of toxic ones, in deviations.
    usual = max(n_toxic, 1) / max(n, 1)
    both = F.col("clean") + F.col("toxic")
    gap = F.abs(F.col("toxic") - usual * both) / F.sqrt(both * max(usual * (1 - usual), 1e-9))
    best = counts.where((both >= LEAST_DOCUMENTS) & (gap >= LEAST_GAP)).orderBy(F.desc(gap), "name").limit(FEATURES)
    names = [r["name"] for r in best.select("name").collect()]
    model = ToxicityModel(restorer, names, np.zeros(len(names)), 0.0)
    numbered = spark.sparkContext.broadcast(model)

    def number(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [numbered.value.features(t) for t in texts(batch.column("text"))]
        return batch_of(features=pa.array(found, pa.list_(pa.int32())), toxic=batch.column("toxic"))

    rows = [(list(r["features"]), int(r["toxic"] > 0)) for r in map_rows(sample, number, "features array<int>, toxic int").collect()]
    if 0 < n_toxic < n:
        model.weights, model.bias = fit(rows, len(names))
    else:
        model.bias = 10.0 if n_toxic else -10.0
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, from 0 to 1.

    Null texts are scored as empty ones, by the usual share of toxic documents. A column that
    is already called ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t) for t in texts(batch.column("text"))]
        return batch.set_column(batch.schema.get_field_index("toxicity"), "toxicity", pa.array(scores, pa.float64()))

    out = docs.withColumn("toxicity", F.lit(None).cast("double"))
    return map_rows(out, work, out.schema)
