"""Exact histogram of encoded document lengths with suffix sums.

One row per length answers, for that length as the context limit, how many
documents and tokens there are in all, how many are longer, and how many
tokens remain when every document is cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.llm import encoding
from registrum.session import ensure_checkpoint_dir

BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents per encoded length (``n_tokens, documents``); missing and empty texts have length 0.

    Every task sums its own lengths, so the shuffle carries a row per length
    and task, not per document.
    """
    path = tokenizer or encoding.default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, int] = {}
        for batch in batches:
            lengths = [len(x) for x in encoding.encode_column(path, batch["text"])]
            for length, n in zip(*np.unique(lengths, return_counts=True), strict=True):
                totals[int(length)] = totals.get(int(length), 0) + int(n)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals.keys(), pa.int64()), pa.array(totals.values(), pa.int64())],
                ["n_tokens", "documents"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Suffix sums of a length histogram, one row per length taken as a context limit.

    ``longer_documents`` and ``longer_tokens`` count what lies above the
    limit, ``truncated_tokens`` the tokens left when longer documents are cut
    at it, and ``quantile`` the share of documents at or below it.  Sums run
    within blocks of lengths and over the block totals, so no task sorts the
    whole histogram.
    """
    sums = {"documents": F.col("documents"), "tokens": F.col("documents") * F.col("n_tokens")}
    rows = histogram.select("n_tokens", *[v.alias(k) for k, v in sums.items()],
                            F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    blocks = rows.groupBy("block").agg(*[F.sum(k).alias(f"block_{k}") for k in sums])
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("block", *[F.coalesce(F.sum(f"block_{k}").over(above), F.lit(0)).alias(f"above_{k}")
                                      for k in sums],
                           *[F.sum(f"block_{k}").over(everything).alias(f"total_{k}") for k in sums])
    inner = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = {k: F.coalesce(F.sum(k).over(inner), F.lit(0)) + F.col(f"above_{k}") for k in sums}
    joined = rows.join(blocks, "block")
    return joined.select(
        "n_tokens", "documents", "tokens", "total_documents", "total_tokens",
        longer["documents"].alias("longer_documents"), longer["tokens"].alias("longer_tokens"),
    ).withColumns({
        "truncated_tokens": F.expr("total_tokens - longer_tokens + longer_documents * n_tokens"),
        "quantile": F.expr("1 - longer_documents / total_documents"),
    })


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ensure_checkpoint_dir(spark)
    return context_limits(length_histogram(docs).checkpoint())
