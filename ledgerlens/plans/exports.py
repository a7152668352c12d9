"""CSV hand-offs: dimension dumps and an extract written and read back under its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.ordering import sort_bounded
from ledgerlens.operators.extracts import EXTRACT_MONTHLY_SQL, extract_monthly
from ledgerlens.operators.lines import dated_lines
from ledgerlens.sources.csvio import read_csv_extract, write_csv_extract
from ledgerlens.sources.star import load_star

DIMENSIONS = ("dim_customer", "dim_product", "dim_region", "dim_channel")


def dimension_csv_dump(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Write the four dimensions as headed CSV ordered by id; return rows written per table.

    The counts are taken by reading each file back with its declared schema.
    """
    star = load_star(spark, star_dir)
    tables = star.tables()
    counts = []
    for name in DIMENSIONS:
        df = tables[name]
        path = f"{out_dir}/{name}"
        write_csv_extract(df, path, [df.columns[0]])
        counts.append(read_csv_extract(spark, path, S.STAR_TABLES[name])
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def csv_extract_roundtrip(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Write the monthly extract as CSV and read it back typed, failing on malformed rows."""
    star = load_star(spark, star_dir)
    path = f"{out_dir}/extract_monthly"
    # The monthly extract is already sorted in one partition.
    write_csv_extract(extract_monthly(dated_lines(star.fact)), path)
    return sort_bounded(read_csv_extract(spark, path, S.EXTRACT_MONTHLY), "year_month")


# DuckDB statements stating what the CSV jobs return.

CSV_EXTRACT_ROUNDTRIP_SQL = EXTRACT_MONTHLY_SQL

DIMENSION_CSV_DUMP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in DIMENSIONS)
