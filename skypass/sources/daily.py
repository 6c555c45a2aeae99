"""Append-only tables partitioned by UTC day and deduplicated on write."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from skypass.sources.folder import Folder
from skypass.sources.parquet import write_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_new_rows(df: DataFrame, path: str, key: str, day: Column) -> None:
    """Deduplicate ``df`` by ``key`` and append the rows that are not already in the table.

    Rows with the same key must be identical. Even a late duplicate then has the same day and ``received_at`` as the
    original, so only the matching partitions and time range are read. The append is idempotent and safe to retry after
    a partial failure. ``df`` is evaluated more than once.
    """
    root = Folder(df.sparkSession, path)
    df = df.withColumn("day", day)
    partitions_agg = F.collect_set(
        F.concat(
            F.lit("day="),
            F.coalesce(F.col("day").cast("string"), F.lit(_NULL_PARTITION)),
        )
    )
    received_us = F.unix_micros("received_at")
    partition_names, min_us, max_us = df.agg(
        partitions_agg, F.min(received_us), F.max(received_us)
    ).first()
    if existing_paths := [
        f"{root.path}/{name}" for name in partition_names if root.has(name)
    ]:
        existing_df = df.sparkSession.read.schema(
            df.select(key, "received_at").schema
        ).parquet(*existing_paths)
        in_range = F.col("received_at").between(
            *(F.timestamp_micros(F.lit(us or 0)) for us in (min_us, max_us))
        )
        df = df.join(
            existing_df.where(in_range | F.col("received_at").isNull()),
            key,
            "left_anti",
        )
    if partition_names and not (existing_paths and df.isEmpty()):
        write_table(df.dropDuplicates([key]), root.path, ["day"], append=True)


def read_daily_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table with ``schema`` followed by the ``day`` partition column. It is empty until rows are appended."""
    Folder(spark, path).create()
    return spark.read.schema(StructType([*schema]).add("day", DateType())).parquet(path)
