"""Benchmark passages in documents, against a search of every window. All texts are made up."""

import random
import re

from orderlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _by_windows(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        all_words = _words(item_text)
        n = min(window, len(all_words))
        windows = {tuple(all_words[i : i + n]) for i in range(len(all_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), hit, sorted(found)


def test_hits_match_a_search_of_every_window(spark, monkeypatch):
    rng, window = random.Random(8), 4

    def text(n):  # few words, so that windows recur and overlap
        return "".join(rng.choice(["a", "B", "ñu", "É", "7"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    items = [(f"q{i}", text(rng.randrange(12))) for i in range(12)] + [("none", None), ("signs", "?!"), ("q1", text(9))]
    docs = [(i, text(rng.choice([0, 1, 3, 10, 60]))) for i in range(150)] + [(150, None), (151, ""), (1, text(20)), (152, text(5_000))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for words_per_pass in (decontamination.WORDS_PER_PASS, 20):
        monkeypatch.setattr(decontamination, "WORDS_PER_PASS", words_per_pass)
        rows = decontamination.find_contamination(table, benchmark, window).collect()
        assert len(rows) == len(docs)
        for r in rows:
            hit = {w for h in r["found"]["hits"] for w in range(h["start"], h["stop"])}
            assert (r["found"]["n_words"], hit, r["found"]["items"]) == _by_windows(r["text"], items, window), r["text"]
    assert decontamination.find_contamination(table.where("false"), benchmark).count() == 0
    clean = decontamination.find_contamination(table, benchmark.where("false"), window).collect()
    assert all(not r["found"]["hits"] for r in clean)
