"""Prepare the documents of a data folder for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the data folder,
and returns a DataFrame.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.decontamination import remove_contaminated
from tickbars.llm.near_dedup import keep_one_of_each
from tickbars.llm.quality import quality_score, train_quality
from tickbars.llm.queries import MIN_QUALITY, surrogate_key, coded_documents, training_labels
from tickbars.llm.surrogates import replace_personal_data
from tickbars.session import scratch_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(quality_score(F.col("text"), model) >= MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and secrets."""
    hidden = replace_personal_data(docs, surrogate_key()).select(docs.columns)
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids to train on and the bytes decoded from them, with counts and digests."""
    return coded_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
