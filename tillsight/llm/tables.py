"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.sources.sinks import work_dir, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    This cuts the lineage where all executors can read the rows again, and
    gives Spark the true size of the table for its choice of joins.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, work_dir(spark, f"llm/{name}")))
