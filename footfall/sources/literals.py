"""Build small DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed `rows` as a query plan literal. Unlike `createDataFrame`, needs no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
