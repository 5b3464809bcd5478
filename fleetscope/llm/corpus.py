"""Read the corpus tables and keep intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import prepare, ship_package, work_dir

#: Python workers hold a few Arrow batches at a time, whatever the length of the documents in them.
ARROW_BATCH_BYTES = "16m"


def set_up(spark: SparkSession) -> None:
    """Make the session ready for jobs that run Python on executors."""
    prepare(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def read_corpus(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """One corpus table of the folder ``root``, only the named columns if any are named."""
    set_up(spark)
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    Later steps then read the rows instead of computing them again, also after
    executors are lost.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/rows.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that both sides are shuffled for.

    For tables with a row for each document or so: their files can be small enough
    for a broadcast, which would build all their rows in the driver's memory.
    """
    return df.hint("merge")


def side_packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all others in one column ``others``.

    Working columns of an operator then never clash with those of its input.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(0)).alias("others"))


def side_unpacked(df: DataFrame, columns: list[str], *results: str) -> DataFrame:
    """The input's ``columns`` again, then the ``results``, which replace columns of the same names."""
    own = [F.col(c) if c in df.columns and c != "others" else F.col(f"others.`{c}`").alias(c) for c in columns if c not in results]
    return df.select(*own, *results)
