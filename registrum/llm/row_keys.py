"""A key for every row, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column already."""
    taken = {x.lower() for x in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(docs: DataFrame, folder: str, column: str = "doc_id") -> tuple[DataFrame, str]:
    """The rows with a whole-number key that no two share, and the name of that column.

    Ids that are all filled and different are the key themselves.  Otherwise
    the rows are written below ``folder`` in order of their ids, missing ones
    last and equal ones by text, and numbered; keys then compare as ids do.
    """
    id_ = F.col(column).cast("long")
    counts = docs.groupBy(id_.alias("id")).agg(F.count("*").alias("n"))
    if counts.filter("id is null or n > 1").isEmpty():
        return docs, column
    key, order = free_name(docs, "row_key"), [id_.asc_nulls_last(), F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .withColumn(key, F.monotonically_increasing_id()).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder), key
