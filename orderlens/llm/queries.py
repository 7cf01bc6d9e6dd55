"""The operators on the corpus tables of a folder, with the settings of a training run.

Each function takes the session and a folder holding ``documents.parquet``, ``labels.parquet``
and ``benchmark.parquet``, works on whole tables, and returns ids, counts and checksums of what
its operator made, so that results can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, manifest, near_duplicates, packing, personal_data, ranked_search, repeated_lines, repeated_passages, sharding, toxicity, wavelet
from orderlens.llm.tokens import tokenizer_path
from orderlens.sources.store import new_table_path

SEQUENCE_LENGTH = 2048
SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(documents(spark, folder), tokenizer_path("word_bpe_49k.json"), SEQUENCE_LENGTH)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a uniform shuffle into equal shards."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's tokens, read back from the shard files."""
    path = new_table_path(spark, "token_files")
    wavelet.write_shards(documents(spark, folder), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return wavelet.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_contamination(documents(spark, folder).select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels, by a hash, is held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and places."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    full = F.filter("spans", lambda s: s["pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind):
        return F.size(F.filter(full, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(full), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document, and how many others it is linked to."""
    return near_duplicates.near_duplicates(documents(spark, folder)).select("doc_id", "class_id", "n_links")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    done = repeated_passages.remove_repeats(documents(spark, folder))
    return done.select(
        "doc_id",
        F.octet_length("raw").cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that earlier ones have."""
    done = repeated_lines.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def tamper_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof against the manifest of all; about a seventh, by a hash of the id, is
    presented with another length than it had when the manifest was made."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    altered = manifest.field_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaf = manifest.field_digest(*fields)
    leaves = documents(spark, folder).select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, altered).alias("altered"))
    proven = manifest.add_proofs(leaves, "lang", "doc_id", "leaf")
    found = proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.path_digest("path").alias("proof_sha256"),
        manifest.fold(F.coalesce("altered", "leaf"), "path").alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
