"""History in an external relational database: partitioned reads and batched inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str = "id",
              num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries over ``partition_column``.

    The bounds come from one ``min``/``max`` query so every partition reads a slice.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .options(**props).load().first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is not None and bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
               properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts from every partition."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())
