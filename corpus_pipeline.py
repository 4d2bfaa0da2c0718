"""Corpus pipeline: from raw documents to token files of a clean, mixed training set.

Documents may lack an id or share one: stages that look rows up do so by a key
of their own (:mod:`registrum.llm.row_keys`).  All columns of the documents go
through every stage but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import decontamination, mixing, near_duplicates, row_keys, token_shards, toxicity
from registrum.session import job_dir

NEAR_PERCENT = 80


def _with_key(spark: SparkSession, docs: DataFrame, *columns: str) -> tuple[DataFrame, str, DataFrame]:
    """Documents with a row key, its name, and the columns that an operator reads, with the key as their id."""
    keyed, key = row_keys.keyed(docs, job_dir(spark, "row_keys"))
    return keyed, key, keyed.select(F.col(key).alias("doc_id"), "text", *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.train(raw, spark.read.parquet(f"{folder}/labels.parquet"))
    names = row_keys.free_name(docs, "score"), row_keys.free_name(docs, "predicted")
    return toxicity.score(docs, model, names).filter(F.col(names[1]) == 0).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component."""
    keyed, key, plain = _with_key(spark, docs)
    found = near_duplicates.near_duplicates(plain, job_dir(spark, "near_duplicates"), NEAR_PERCENT)
    gone = found.filter("not kept").select(F.col("doc_id").alias(key))
    return keyed.join(gone, key, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    keyed, key, plain = _with_key(spark, docs)
    found = decontamination.find_contamination(plain, items, job_dir(spark, "decontamination"))
    gone = found.filter("contaminated").select(F.col("doc_id").alias(key))
    return keyed.join(gone, key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those it leaves out go."""
    keyed, key, plain = _with_key(spark, docs, "source")
    times = row_keys.free_name(keyed, "copies")
    taken = mixing.copies(plain, job_dir(spark, "mixing")).filter("copies > 0").select(
        F.col("doc_id").alias(key), F.col("copies").alias(times))
    repeated = F.explode(F.sequence(F.lit(1), F.col(times)))
    return keyed.join(taken, key).withColumn(times, repeated).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, listed per document as read back."""
    return token_shards.read_shards(token_shards.write_shards(docs, job_dir(spark, "token_shards")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing and rereading the table between them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return docs
