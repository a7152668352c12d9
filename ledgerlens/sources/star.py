"""Scanning the sales star with its declared schemas, and writing it back."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S


def table_path(star_dir: str, name: str) -> str:
    return os.path.join(star_dir, f"{name}.parquet")


def read_table(spark: SparkSession, star_dir: str, name: str,
               declared: S.T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of the star with its declared schema, never inferring."""
    declared = declared or S.STAR_TABLES.get(name) or S.MIX_WEIGHTS
    return spark.read.schema(declared).parquet(table_path(star_dir, name))


def check_columns(spark: SparkSession, star_dir: str) -> None:
    """Fail if a stored star table lacks a declared column that has no default.

    A declared schema alone would fill such a column with nulls.
    """
    for name, declared in S.STAR_TABLES.items():
        stored = spark.read.parquet(table_path(star_dir, name)).columns
        defaults = S.FACT_DEFAULTS if name == "fact_sales" else {}
        absent = [c for c in declared.fieldNames() if c not in stored and c not in defaults]
        if absent:
            raise ValueError(f"{name} lacks {', '.join(absent)}")


@dataclass(frozen=True)
class Star:
    """The raw fact feed and its four dimensions."""

    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    region: DataFrame
    channel: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.fact,
            "dim_customer": self.customer,
            "dim_product": self.product,
            "dim_region": self.region,
            "dim_channel": self.channel,
        }


def load_star(spark: SparkSession, star_dir: str) -> Star:
    """Scan the five star tables under ``star_dir`` with their declared schemas."""
    return Star(
        fact=read_table(spark, star_dir, "fact_sales"),
        customer=read_table(spark, star_dir, "dim_customer"),
        product=read_table(spark, star_dir, "dim_product"),
        region=read_table(spark, star_dir, "dim_region"),
        channel=read_table(spark, star_dir, "dim_channel"),
    )


def write_star(star: Star, out_dir: str) -> None:
    """Replace the star under ``out_dir``: one Parquet table per name.

    The fact must carry ``year_month`` and is partitioned by it, so reports
    that filter on months read only those folders. Its rows are written by the tasks that
    hold them, one file for each of a task's months, so the caller decides how they are dealt.
    The tables are independent, so they are written by concurrent Spark jobs.
    """
    def write(name: str, df: DataFrame) -> None:
        if name == "fact_sales":
            df.write.mode("overwrite").partitionBy("year_month").parquet(f"{out_dir}/{name}")
        else:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    tables = star.tables()
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(write, name, df) for name, df in tables.items()]:
            done.result()


def load_weights(spark: SparkSession, star_dir: str) -> DataFrame:
    """Scan the sampling weights table."""
    return read_table(spark, star_dir, "mix_weights", S.MIX_WEIGHTS)
