"""From a raw corpus to packed training sequences.

``STAGES`` runs over ``documents.parquet`` in order. Each stage takes the session, the documents
that are left and the folder of tables, and gets to see only what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from orderlens.llm.queries import SEQUENCE_LENGTH
from orderlens.llm.tokens import tokenizer_path
from orderlens.sources.store import new_table_path, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.score(docs, toxicity.learn(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of benchmark items, and without documents that are mostly such."""
    return decontamination.remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: the token ids of each piece, whole sequences together and in order."""
    packed = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_LENGTH)
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` of a folder; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "_")))
    return docs
