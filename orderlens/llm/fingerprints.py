"""Document fingerprints that feel the order of words, made with SQL functions only.

Order MinHash: a text's runs of three words are numbered by occurrence, so that repeats count.
Each hash function selects the two smallest of all these, puts the two back into text order and
hashes that pair. Two texts' fingerprints agree in about as many places as an edit leaves such
pairs in place, while the same words in another order agree in few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUNCTIONS = 32


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text``: an array of hashes called ``name``.

    Words lie between blanks, and long ones are cut at 16 characters. Null and empty texts and
    such of blanks only share one fingerprint. A column that is called ``name`` is replaced.
    """
    words, runs, firsts, numbered, chosen = (f"_{name}_{part}" for part in ("words", "runs", "firsts", "numbered", "chosen"))
    found = df.withColumn(words, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\S{1,16})")))
    # A run's hash and its place in one number, the hash in the upper half: those sort fast.
    hashed = F.transform(words, lambda w, i: F.shiftleft(F.hash(w, F.get(words, i + 1), F.get(words, i + 2)).cast("long"), 32).bitwiseOR(i.cast("long")))
    found = found.withColumn(runs, F.sort_array(hashed))
    # Equal runs now stand together in text order: note where each kind begins, then number them.
    places = F.when(F.size(runs) > 0, F.sequence(F.lit(0), F.size(runs) - 1)).otherwise(F.array().cast("array<int>"))
    found = found.withColumn(firsts, F.filter(places, lambda i: (i == 0) | (_run(F.get(runs, i - 1)) != _run(F.get(runs, i)))))

    def occurrences(begin: Column, kind: Column) -> Column:
        end = F.coalesce(F.get(firsts, kind + 1), F.size(runs))
        return F.transform(F.sequence(begin, end - 1), lambda i: F.xxhash64(_run(F.get(runs, i)), i - begin))

    found = found.withColumn(numbered, F.flatten(F.transform(firsts, occurrences)))

    def selected(function: int) -> Column:
        hashes = F.transform(numbered, lambda r: F.xxhash64(r.bitwiseXOR(F.lit(function).cast("long"))))
        least = F.array_min(hashes)
        return F.array(F.array_position(hashes, least), F.array_position(hashes, F.array_min(F.array_remove(hashes, least))))

    # One expression for each function: inside a lambda, Spark would hash all runs anew for each use.
    found = found.withColumn(chosen, F.array(*map(selected, range(FUNCTIONS))))

    def ordered_pair(function: int) -> Column:
        one, other = (F.get(runs, (F.col(chosen)[function][i] - 1).cast("int")) for i in (0, 1))
        swapped = _place(one) > _place(other)
        return F.xxhash64(_run(F.when(swapped, other).otherwise(one)), _run(F.when(swapped, one).otherwise(other)))

    return found.withColumn(name, F.array(*map(ordered_pair, range(FUNCTIONS)))).drop(words, runs, firsts, numbered, chosen)


def _run(hash_and_place: Column) -> Column:
    return F.shiftright(hash_and_place, 32)


def _place(hash_and_place: Column) -> Column:
    return hash_and_place.bitwiseAND(F.lit(2**32 - 1))


def likeness(one: str, other: str) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.lit(float(FUNCTIONS))


def as_text(fingerprint: str) -> Column:
    """A fingerprint in hexadecimal digits, 16 for each place."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")
