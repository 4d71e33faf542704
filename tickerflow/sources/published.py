"""Tables that are replaced in full while others read them.

A table has a few slots for its versions and, for each slot, a one-line pointer with the number
of the version in it. A new version is written to the slot of the oldest one; only then is its
pointer written, a single file that appears in one step. Readers take the version with the
highest number, so they see the old table or the new one, whatever happens to the writer. A
query that began on an earlier version can go on until its slot comes round again. One writer
at a time may replace a table.

The version is found through the shared folder alone. ``publish_table`` also gives the table a
name in the catalog, where other sessions find it.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickerflow.sources.sinks import publish_view, rebalanced

SLOTS = 3


def _pointers(spark: SparkSession, folder: str) -> dict[int, tuple[int, str]]:
    """Version number and schema of each filled slot."""
    reader = spark.read.schema("number long, columns string, slot int").option("ignoreMissingFiles", True)
    try:
        rows = reader.json(f"{folder}/pointers").collect()  # one row for each slot
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return {r.slot: (r.number, r.columns) for r in rows}


def _version(spark: SparkSession, folder: str, slot: int, columns: str) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(columns))
    return spark.read.schema(schema).parquet(f"{folder}/versions/{slot}").select(*schema.fieldNames())


def read_published(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of the table in ``folder``, or None if none was published yet."""
    pointers = _pointers(spark, folder)
    if not pointers:
        return None
    slot = max(pointers, key=pointers.get)
    return _version(spark, folder, slot, pointers[slot][1])


def _replace(df: DataFrame, folder: str, partition_by: list[str] | None) -> tuple[DataFrame, str]:
    spark, pointers = df.sparkSession, _pointers(df.sparkSession, folder)
    current = max(pointers, key=pointers.get, default=SLOTS - 1)
    number = pointers[current][0] + 1 if pointers else 1
    slot, columns = (current + 1) % SLOTS, df.schema.json()
    path = f"{folder}/versions/{slot}"
    writer = rebalanced(df, partition_by).write.partitionBy(*partition_by) if partition_by else df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    pointer = spark.range(1).select(F.lit(number).alias("number"), F.lit(columns).alias("columns")).coalesce(1)
    pointer.write.mode("overwrite").json(f"{folder}/pointers/slot={slot}")
    return _version(spark, folder, slot, columns), path


def replace_published(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table in ``folder`` by ``df``, which may be derived from its current version; returns the new one."""
    return _replace(df, folder, partition_by)[0]


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` under ``root`` and let the catalog's view of that name show the new version."""
    table, path = _replace(df, f"{root.rstrip('/')}/{name}", partition_by)
    # Files tell a view its columns; a table without rows may have none.
    value, source = ("NULL", "WHERE false") if table.isEmpty() else ("`{0}`", f"FROM parquet.`{path}`")
    columns = ", ".join(f"CAST({value.format(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema)
    publish_view(df.sparkSession, name, f"SELECT {columns} {source}")
    return table
