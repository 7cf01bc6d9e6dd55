"""The whole corpus pipeline over small tables. All texts, insults and addresses are made up."""

import random

import corpus_pipeline
from orderlens.sources.store import new_table_path


def _text(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(n))


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    clean = {i: _text(rng, 80) for i in range(150)}
    toxic = {i: f"{_text(rng, 20)} you stupid moron idiot {_text(rng, 20)} shut up you idiot" for i in range(200, 260)}
    passage = _text(rng, 30)
    original = _text(rng, 100)
    special = {
        300: original,
        301: original,
        302: original + " end",
        303: f"{_text(rng, 60)} {passage} {_text(rng, 60)}",
        304: f"{_text(rng, 40)} jane@example.org and max at example dot org {_text(rng, 40)}",
        305: "",
        306: None,
    }
    texts = clean | toxic | special
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic] if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = new_table_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        if name != "packing":
            assert sorted(kept.columns) == sorted(docs.columns)
            after[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
        docs = kept

    assert not set(toxic) & set(after["toxicity"])
    assert len({300, 301, 302} & set(after["near duplicates"])) == 1
    assert passage in after["near duplicates"][303] and passage not in after["benchmark decontamination"][303]
    redacted = after["personal data"][304]
    assert redacted.count("[EMAIL]") == 2 and "example" not in redacted
    assert all(after["personal data"].get(i) == t for i, t in clean.items())
    placed = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
    assert placed == set(after["personal data"])

    whole = corpus_pipeline.run(spark, folder)
    assert whole.agg({"length": "sum"}).first()[0] == docs.agg({"length": "sum"}).first()[0]
