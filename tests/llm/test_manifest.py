"""The manifest against a plain recursion over made-up leaves."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf its siblings from below, joined."""
    paths, level, at = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(level) > 1:
        paths = [p + (level[i ^ 1] if i ^ 1 < len(level) else "") for p, i in zip(paths, at)]
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], paths


@pytest.mark.parametrize("height", range(8))
def test_addresses_are_a_permutation_with_subtrees_together(height):
    places = [manifest.address(height, d, np.arange(2**d)) for d in range(height + 1)]
    assert sorted(np.concatenate(places).tolist()) == list(range(2 ** (height + 1) - 1)) and places[0][0] == 0
    if height == 3:  # root and its children first, then four subtrees of three nodes
        assert [p.tolist() for p in places] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize("block_height", [1, 2, 11])
def test_proofs_of_groups_of_all_sizes(spark, monkeypatch, block_height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", block_height)
    sizes = {None: 1, "": 2, "-": 3, "B": 4, "a": 7, "z": 33, "é": 17}  # in order of their bytes
    rows = [(i * 7919 % 1000, g, sha(f"{g}{i}"), "mine") for g, n in sizes.items() for i in range(n)] + [(None, "a", sha("none"), "mine")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, tree string").repartition(5)
    found = manifest.add_proofs(leaves, "lang", "doc_id", "leaf").select(
        "*", manifest.path_digest("path").alias("proof"), manifest.fold("leaf", "path").alias("folded"), manifest.fold(F.lit("0" * 64), "path").alias("forged")
    )
    groups = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], r[2])) for g in sizes}
    subroots = {g: tree([r[2] for r in members]) for g, members in groups.items()}
    root, upper = tree([s for s, _ in subroots.values()])
    want = {
        r[2]: (subroots[g][0], root, sha(path + onward), root)
        for (g, members), onward in zip(groups.items(), upper)
        for r, path in zip(members, subroots[g][1])
    }
    got = found.collect()
    assert {r["leaf"]: (r["subroot"], r["root"], r["proof"], r["folded"]) for r in got} == want and len(got) == len(rows)
    assert all(r["forged"] != root and r["tree"] == "mine" for r in got)


def test_small_manifests(spark):
    one = spark.createDataFrame([(1, "x", sha("a")), (1, "x", sha("a"))], "id long, g string, d string")
    found = manifest.add_proofs(one, "g", "id", "d").select("*", manifest.fold("d", "path").alias("folded")).collect()
    assert len(found) == 2 and all(r["root"] == r["folded"] == sha(sha("a") * 2) for r in found)
    single = manifest.add_proofs(one.limit(1), "g", "id", "d").first()
    assert single["root"] == single["subroot"] == sha("a") and single["path"] == []
    assert manifest.add_proofs(one.where("false"), "g", "id", "d").count() == 0


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([(1, "ab", None), (1, "a", "b"), (1, "é", ""), (None, "-", "-")], "a int, b string, c string")
    got = [r[0] for r in rows.select(manifest.field_digest("a", "b", "c")).collect()]
    assert got == [sha("1:12:ab-"), sha("1:11:a1:b"), sha("1:12:é0:"), sha("-1:-1:-")]
