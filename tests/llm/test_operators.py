"""The corpus operators against brute force, round trips and held-out labels, on small rows.

All texts, labels, addresses and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from orderlens.llm import (
    chat,
    decontamination,
    fingerprints,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    sharding,
    toxicity,
    wavelet,
)

rng = random.Random(3)
VOCABULARY = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


BASE = words(200)
ODD = [None, "", " \n ", "one", "é ü\tß 's", "x" * 5000, BASE, BASE, BASE + " more words at the end", "start " + BASE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD + [words(rng.randint(1, 120)) for _ in range(40)])]
    return spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(name, text):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    t.encode_special_tokens = True
    return t.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_in_full_sequences(docs, rows):
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 64).collect()
    for doc_id, text in rows.items():
        own = sorted((p["piece"], p["ids"]) for p in pieces if p["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(i for _, i in own), "<u4").tolist() == [*whole_ids("word_bpe_49k.json", text), 0]
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 64).collect()
    assert len(packed) == len(pieces)
    sequences: dict[int, list] = {}
    for p in packed:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(p["length"] for p in packed) / 64 + 1


def test_packed_sequences_hold_the_tokens(docs, rows):
    packed = packing.pack_documents(docs.unionAll(docs), tokenizer("word_bpe_49k.json"), 64).collect()
    assert all(len(p["ids"]) == 4 * p["length"] for p in packed)
    for doc_id, text in rows.items():
        want = [*whole_ids("word_bpe_49k.json", text), 0]
        # Every document is there twice.
        own = sorted((p["piece"], p["ids"]) for p in packed if p["doc_id"] == doc_id)
        for copy in (own[::2], own[1::2]):
            assert np.frombuffer(b"".join(i for _, i in copy), "<u4").tolist() == want


def test_stored_token_ids_are_well_compressed(docs):
    files = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 64).inputFiles()
    stored = [f for f in files if "/token_pieces/" in f]
    assert stored and all(".zstd." in f for f in stored)


def test_packing_of_no_pieces(docs):
    assert packing.pack_documents(docs.where("false"), tokenizer("word_bpe_49k.json"), 64).count() == 0


def test_packing_in_several_rounds(spark, monkeypatch):
    pieces = spark.range(1000).selectExpr("id", "1 + id * 37 % 100 AS length")

    def sequences():
        packed = packing.pack(pieces, 100).groupBy("sequence_id").sum("length").collect()
        assert sum(n for _, n in packed) == 50_500 and max(n for _, n in packed) <= 100
        return len(packed)

    assert sequences() <= 510  # 505 if all were full
    # Best fit of sorted sizes needs at most 11/9 of the fewest sequences, in small tasks too.
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 50)
    assert sequences() <= 505 * 11 / 9


def test_shards_have_exact_sizes_and_slots(docs):
    placed = sharding.shuffle_into_shards(docs, 7).collect()
    slots: dict[int, list] = {s: [] for s in range(7)}
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {7, 8} and len({r["doc_id"] for r in placed}) == 50


def test_sharding_keeps_columns_of_any_name(spark):
    schema = "doc_id long, _start string, _n int, row string, _from string, shard string"
    rows = [(i % 5, f"s{i}", i, None, "x", "old") for i in range(40)]
    placed = sharding.shuffle_into_shards(spark.createDataFrame(rows, schema), 3)
    assert placed.columns == ["doc_id", "_start", "_n", "row", "_from", "shard", "slot"]
    found = placed.collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(r[:5] for r in rows)
    assert {r["shard"] for r in found} == {0, 1, 2} and len({(r["shard"], r["slot"]) for r in found}) == 40
    assert sharding.shuffle_into_shards(spark.createDataFrame([], schema), 3).count() == 0


def test_hypergeometric_has_the_right_mean_and_support():
    draw = np.random.default_rng(1)
    found = [sharding.hypergeometric(draw, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(found) - 6) < 0.15 and abs(np.var(found) - 20 * 0.3 * 0.7 * 80 / 99) < 0.4
    assert sharding.hypergeometric(draw, 5, 0, 3) == 3 and sharding.hypergeometric(draw, 0, 5, 3) == 0
    assert abs(sharding.hypergeometric(draw, 10**12, 10**12, 10**10) - 5 * 10**9) < 10**6


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(2).integers(0, 300, 3000).astype("u4")
    lengths = [1000, 2000]
    ids, read, matrix = wavelet.open_shard(wavelet.shard_bytes([None, 4], lengths, values))
    assert ids == [None, 4] and read.tolist() == lengths and matrix.values().tolist() == values.tolist()
    for i in (0, 511, 512, 2999):
        assert matrix.access(i) == values[i]
    places = np.flatnonzero(values == values[7])
    assert matrix.count(int(values[7])) == len(places) and matrix.count(70_000) == 0
    assert [matrix.locate(int(values[7]), n) for n in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.locate(int(values[7]), len(places))


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path = str(tmp_path / "tokens")
    wavelet.write_shards(docs, path, tokenizer("byte_bpe_50k.json"), 2)
    start = 0
    for r in wavelet.read_documents(spark, path).orderBy("start").collect():
        ids = [*whole_ids("byte_bpe_50k.json", rows[r["doc_id"]]), 2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids)) and np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        w = text.split(" ") if text.strip() else []
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in rows.items()}
    for i, t in rows.items():
        links = [j for j, u in rows.items() if j != i and (t == u or sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))]
        assert found[i] == (min([i, *links]), len(links)), i
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_near_duplicates_in_blocks(docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 1)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == whole


def test_repeated_passages_match_brute_force(docs, rows):
    seen: dict[bytes, int] = {}
    for r in repeated_passages.remove_repeats(docs).orderBy("doc_id").collect():
        raw = rows[r["doc_id"]].encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if seen.setdefault(raw[i : i + 50], r["doc_id"]) < r["doc_id"]:
                gone[i : i + 50] = b"\1" * 50
        assert r["kept"] == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(s["stop"] - s["start"] for s in r["removed"]) == sum(gone)


def test_many_windows_of_one_anchor_are_sorted_in_shares(monkeypatch):
    own, line = random.Random(5), b"the very same line again\n"
    slices = []
    for doc in range(40):
        edge = bytes(own.choices(b"abcd", k=60))
        slices.append((own.randrange(12), doc, 7, line * own.randint(2, 30) + edge + line * 3))
    sorted_at_once, sort = [], repeated_passages.sorted_groups
    monkeypatch.setattr(repeated_passages, "WINDOWS_AT_ONCE", 500)
    monkeypatch.setattr(repeated_passages, "sorted_groups", lambda w: sorted_at_once.append(len(w)) or sort(w))
    gone = {(part, i) for _, part, a, b in repeated_passages._removed(slices) for i in range(a, b)}
    least: dict[bytes, int] = {}
    for doc, _, _, raw in slices:
        for i in range(len(raw) - 49):
            least[raw[i : i + 50]] = min(doc, least.get(raw[i : i + 50], doc))
    hit = [(part, i) for doc, part, _, raw in slices for i in range(len(raw) - 49) if least[raw[i : i + 50]] < doc]
    assert gone == {(part, 7 + i + k) for part, i in hit for k in range(50)}
    assert max(sorted_at_once) < 1500 < sum(len(r[3]) for r in slices) / 5


def test_toxicity_finds_disguised_words(spark):
    texts = [(i, words(30) + (" blorkhead" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame([*texts, (999, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id % 5 > 0"), table.select("doc_id", "toxic"))
    scored = toxicity.score(table.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in scored]) > 0.95
    assert 0 <= model.score("") < 0.5
    for disguised in ("bl0rkh3ad", "b l o r k h e a d", "blorrrrkhead"):
        assert model.score(f"{words(20)} {disguised}") >= 0.5, disguised
    ends = f"{VOCABULARY[0]} {VOCABULARY[1]} blorkhead"
    for apart in ("a blorkhead", "blorkhead " + VOCABULARY[2], ends):
        assert "blorkhead" in model.restorer.words(" ".join(apart.replace(" ", ""))), apart
    assert model.score(f"such a {' '.join('blorkhead')}") >= 0.5


def test_toxicity_finds_words_in_signs_and_long_runs(spark):
    texts = [(i, words(30) + (" soil" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.select("doc_id", "toxic"))
    for disguised in ("$oil", "soi|", "$01|", "5011", "s" + "o" * 60 + "il"):
        assert model.score(f"{words(20)} {disguised}") >= 0.5, disguised
    assert model.score(f"{words(20)}! (17)") < 0.5


def test_toxicity_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["toxicity"] < 0.5 for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()} == {True}


def test_personal_data(spark):
    text = "Write to ann.lee@mail.example.com or +1 (017) 555-7713 from 10.0.0.1, not 999.0.0.1; card 4111 1111 1111 1111."
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "clean text of 12 words")], "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["kind"], text[s["start"] : s["stop"]]) for s in r["spans"] if s["pattern"]] for r in found.collect()}
    assert spans == {
        1: [("email", "ann.lee@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")],
        2: [],
        3: [],
    }


def test_short_forms_are_found_in_tables_of_any_size(spark):
    # Made-up numbers.
    text = "Call +1 (017) 555-7713 today. Again: 555-7713, not 555-2041."
    for others in (0, 5000):
        table = spark.createDataFrame([(text,), *((f"Part {100 + i % 900}-{1000 + i} is sold out.",) for i in range(others))], "text string")
        spans = personal_data.learn(table).label(text)
        assert [(text[a:b], pattern) for _, a, b, pattern in spans] == [("+1 (017) 555-7713", True), ("555-7713", False)], others


def test_short_forms_are_found_far_from_the_full_one(spark):
    # Made-up numbers.
    field = personal_data.learn(spark.createDataFrame([], "text string"))
    short = "Then 555-7713 rang, order 12 came. " * 60
    for text in ("Call +1 (017) 555-7713. " + short, short + "Call +1 (017) 555-7713."):
        found = [text[a:b] for _, a, b, pattern in field.label(text) if not pattern]
        assert found == ["555-7713"] * 60


def test_benchmark_passages_are_found_and_cut(spark, docs):
    passage = " ".join(f"item{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage), (2, "Two, words"), (3, None)], "item_id long, text string")
    table = spark.createDataFrame(
        [(1, f"{BASE} {passage} {BASE}"), (2, "here are two WORDS. " + BASE), (3, passage), (4, None), (5, BASE)], "doc_id long, text string"
    )
    found = {r["doc_id"]: r["found"] for r in decontamination.find_contamination(table, benchmark).collect()}
    assert [found[i]["items"] for i in range(1, 6)] == [["1"], ["2"], ["1"], [], []]
    assert [(h["start"], h["stop"]) for h in found[1]["hits"]] == [(200, 212)]
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_contamination(table, benchmark).collect()}
    assert cleaned == {1: f"{BASE}  {BASE}", 2: "here are . " + BASE, 4: None, 5: BASE}
    assert decontamination.find_contamination(docs, benchmark).count() == 50


def test_reply_trees_give_their_best_branch(spark):
    messages = spark.createDataFrame(
        [(1, 1, None, "user", "q </s>", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "<|im_end|>", 0.9), (1, 4, 3, "user", None, 0.5)],
        "tree long, message long, answers long, role string, text string, score double",
    )
    both = chat.best_branches(messages, branches=2)
    assert sorted((r["rank"], r["depth"], r["role"]) for r in both.collect()) == [
        (1, 1, "user"), (1, 2, "assistant"), (1, 3, "user"), (2, 1, "user"), (2, 2, "assistant"),
    ]
    written = chat.format_branches(chat.best_branches(messages.fillna("", ["text"]))).collect()
    assert chat.turns_of(written[0]["formatted"]) == [("user", "q </s>"), ("assistant", "<|im_end|>"), ("user", "")]
    (loss,) = written[0]["loss"]
    assert chat.unescaped(written[0]["formatted"][loss["start"] : loss["stop"]]) == "<|im_end|>"


def test_fingerprints_feel_order(spark):
    w = BASE.split()
    turned = " ".join(w[100:] + w[:100])
    shuffled = " ".join(sorted(w))
    table = fingerprints.add_fingerprint(spark.createDataFrame([(BASE, BASE, turned, shuffled, None, "")], "a string, b string, c string, d string, e string, f string"), "a", "fa")
    for c in "bcdef":
        table = fingerprints.add_fingerprint(table, c, f"f{c}")
    same, turned_, sorted_, empty = table.select(*[fingerprints.likeness(*p) for p in (("fa", "fb"), ("fa", "fc"), ("fa", "fd"), ("fe", "ff"))]).first()
    assert same == empty == 1.0 and sorted_ <= turned_ < 0.8


def likeness_of(spark, one, other):
    table = fingerprints.add_fingerprint(spark.createDataFrame([(one, other)], "a string, b string"), "a", "fa")
    return fingerprints.add_fingerprint(table, "b", "fb").select(fingerprints.likeness("fa", "fb")).first()[0]


def test_fingerprints_count_repeats(spark):
    one, other = (" ".join(VOCABULARY[i : i + 12]) + " " for i in (0, 12))
    assert likeness_of(spark, one * 3, one * 300) < 0.5
    assert likeness_of(spark, one * 20 + other * 20, (other + one) * 20) < 0.8
    assert likeness_of(spark, one * 300, one * 300 + "end") > 0.9
