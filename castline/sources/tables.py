"""Input table I/O. Each table is a Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from castline.schemas import TABLES
from castline.validation import require_columns, require_one_of


def table_path(data_dir: str, name: str) -> str:
    require_one_of("table", name, TABLES)
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns raise an error instead of being filled with nulls."""
    expected_schema = StructType.fromDDL(schema)
    require_columns(spark.read.parquet(path), expected_schema.names)
    return spark.read.schema(expected_schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are optimized away."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
