"""Removal of repeated lines against a plain loop. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from orderlens.llm import repeated_lines

BLANKS = " \t\n\x0b\f\r"


def fold(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def expected(rows):
    """(kept text, lines, dropped lines) of each (doc_id, text)."""
    owner: dict[str, int] = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            owner.setdefault(fold(line), doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 10 or owner[fold(x)] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def result(spark, rows, batches):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    done = repeated_lines.drop_repeated_lines(docs, batches)
    return [tuple(r) for r in done.select("doc_id", "kept_text", "n_lines", "n_dropped").collect()]


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_lines_stay_in_their_first_document(spark, batches):
    rng = random.Random(5)
    pool = [f"line number {i} of the pool" for i in range(40)] + ["short", "", "ÉCOLE DES BEAUX", "école des beaux", "ÉcoLe deS bEAUX"]
    pool += ["  Line Number 3 of THE pool\r", "\x0bline number 3 of the pool\t", "123456789", "1234567890", "x" * 30_000]
    rows = [(i * 7 % 101, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12)))) for i in range(101)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (-5, "line number 1 of the pool\nline number 1 of the pool")]
    rows += [(203, "\n".join(pool * 3)), (204, "\n".join(pool[:40]))]
    assert sorted(result(spark, rows, batches)) == sorted(expected(rows))


def test_rows_of_one_document_and_without_id(spark):
    rows = [(1, "a line of some length\nb"), (1, "b\na line of some length"), (1, "b\na line of some length"), (None, "another line here"),
            (0, "another line here\nc"), (2, "a line of some length")]
    assert sorted(result(spark, rows, 2), key=str) == sorted(
        [(1, "a line of some length\nb", 2, 0), (1, "b\na line of some length", 2, 0), (1, "b\na line of some length", 2, 0),
         (None, "another line here", 1, 0), (0, "c", 2, 1), (2, "", 1, 1)], key=str)


def test_other_columns_and_an_empty_table(spark):
    schema = "doc_id long, text string, doc string, `a.b` string, lines int, places int, row int, kept_text string, h1 int"
    docs = spark.createDataFrame([(1, "x", "own", "dot", 5, 6, 7, "old", 8)], schema)
    done = repeated_lines.drop_repeated_lines(docs)
    assert done.columns == ["doc_id", "text", "doc", "a.b", "lines", "places", "row", "h1", "kept_text", "n_lines", "n_dropped"]
    assert tuple(done.first()) == (1, "x", "own", "dot", 5, 6, 7, 8, "x", 1, 0)
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a line of some length")], "doc_id long, text string")
    plan = repeated_lines.drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
