"""Helpers for reading input tables and building DataFrames with declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.schemas import TABLE_SCHEMAS, Fields, to_ddl
from postlake.session import apply_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, a single file or a directory, from ``data_dir`` with its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def empty_table(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return project_to_schema(spark.range(1).limit(0), fields)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that later scans do not need a Python worker."""
    schema = StructType.fromDDL(to_ddl(fields))
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def project_to_schema(
    df: DataFrame, fields: Fields, *leading_columns: str
) -> DataFrame:
    """Select ``leading_columns``, then ``fields`` in order, cast to their types; missing fields become null."""
    existing_columns = set(df.columns)
    cast_exprs = [
        f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in fields.items()
    ]
    return df.selectExpr(*leading_columns, *cast_exprs)
