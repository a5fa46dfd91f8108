"""Reading staged tables back, as the read endpoints serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks.staged import read_staged

PREVIEW_ROWS = 100


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows; Spark stops reading once it has them."""
    return df.limit(n)


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by column name, with nulls written as null."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("record"))


def serve_previews(spark: SparkSession, tables: dict[str, str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` JSON records of each staged table; a missing table raises."""
    out = None
    for name, path in tables.items():
        records = to_json_records(preview(read_staged(spark, path), n)).select(
            F.lit(name).alias("staged_table"), "record")
        out = records if out is None else out.unionByName(records)
    return out
