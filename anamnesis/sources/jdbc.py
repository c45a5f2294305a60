"""Relational databases over JDBC: full-table reads, query reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 1) -> DataFrame:
    """A whole table; with ``partition_column`` the scan is split into ``partitions`` range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of a query run by the database (filters and joins stay on its side)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None,
                partitions: int | None = None) -> None:
    """Append rows in batched inserts, one transaction per batch and partition, never a commit per row.

    ``partitions`` caps the number of concurrent connections to the database.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_tables(tables: dict[str, DataFrame], url: str, batch_size: int = 10_000, properties: dict | None = None,
                  prefix: str = "") -> dict[str, int]:
    """Append each table, in the given (dependency) order; returns the rows sent per table."""
    sent = {}
    for name, df in tables.items():
        append_jdbc(df, url, prefix + name, batch_size, properties)
        sent[name] = df.count()
    return sent
