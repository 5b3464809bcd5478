"""File formats and SQL access over the stored tables.

CSV and JSON are read with the declared schemas and written with a header
and ISO-8601 UTC times; Parquet snapshots pass data between job stages;
``run_sql`` runs parameterised Spark SQL over the tables registered as views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.session import prepare
from fleetscope.sources.tables import read_table

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Ids are kept exactly as recorded, blanks included.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """CSV with a header, typed by the declared schema of ``table`` (never inferred)."""
    prepare(spark)
    return (spark.read.schema(schemas.TABLES[table]).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header and ISO-8601 UTC timestamps, no index column."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    prepare(spark)
    reader = spark.read
    if table is not None:
        reader = reader.schema(schemas.TABLES[table])
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, if_exists: str = "append",
                partition_by_month: bool = False, time_col: str = "timestamp") -> int:
    """Write ``df`` as a table folder: ``fail``, ``replace`` or ``append``. Returns the row count.

    Month partitions (year and month of ``time_col``) let time-bounded reads
    prune whole folders.
    """
    modes = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
    if if_exists not in modes:
        raise ValueError(f"if_exists must be one of {sorted(modes)}")
    out = df
    writer_cols: Sequence[str] = ()
    if partition_by_month:
        out = df.withColumn("year", F.year(time_col)).withColumn("month", F.month(time_col))
        writer_cols = ("year", "month")
    out = out.checkpoint(eager=True)
    writer = out.write.mode(modes[if_exists])
    if writer_cols:
        writer = writer.partitionBy(*writer_cols)
    writer.parquet(path)
    return out.count()


def register_tables(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> list[str]:
    """Register the stored tables under ``root`` as temporary views named after them."""
    names = list(names or schemas.TABLES)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, root: str, query: str, params: dict | None = None) -> DataFrame:
    """Spark SQL with named parameters (``:name``) over the stored tables as views."""
    register_tables(spark, root)
    return spark.sql(query, args=params or None)
