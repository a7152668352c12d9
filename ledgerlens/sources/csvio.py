"""CSV extracts: ordered, headed, quoted files that read back to the same values.

Spark's CSV writer trims surrounding spaces by default; both directions turn
that off so names keep their spaces. Quotes inside values are doubled, nulls
are empty unquoted fields and empty strings are written as ``""``. Decimals
are written in plain notation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark reads a quoted empty field and an unquoted one alike unless told apart:
# quoted empties are read as this marker first and turned back into "".
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_extract(df: DataFrame, path: str,
                      order_by: Sequence[str | Column] | None = None) -> None:
    """Write ``df`` as CSV with a header, replacing what is at ``path``.

    With ``order_by`` the rows are globally sorted first; Spark range-partitions
    the sort, so part files named in sequence hold the rows in order and no
    single task has to write the whole extract. Without it the rows are
    written in the order and partitioning ``df`` already has.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").options(**_COMMON)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType,
                     fail_fast: bool = True) -> DataFrame:
    """Read a headed CSV into typed columns with a declared schema.

    With ``fail_fast`` a row that does not parse fails the job instead of
    being dropped or nulled. An unquoted empty field reads as null and a
    quoted one (``""``) as the empty string.
    """
    raw = (spark.read.schema(schema).options(**_COMMON)
           .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
           .option("multiLine", "true")
           .option("nullValue", "")
           .option("emptyValue", _QUOTED_EMPTY)
           .option("enforceSchema", "false")
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
