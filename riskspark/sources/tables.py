"""Read the loan tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskspark.schema import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when names or types differ; nullability is not compared."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        missing = sorted(set(want) - set(got), key=str)
        extra = sorted(set(got) - set(want), key=str)
        raise SchemaMismatchError(
            f"{what}: schema differs from the declared one; "
            f"missing or retyped {missing}, unexpected {extra}")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               strict: bool = True) -> DataFrame:
    """Read one Parquet table in its declared column order.

    The file's own schema is compared with the declared one first (a footer
    read, no data scan); a mismatch fails instead of being coerced.
    """
    declared = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    if strict:
        check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_applications")


def read_prediction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_runs")


def read_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scorecards")


def read_code_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_book")


def read_feature_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_catalog")


def read_application_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "application_lines")
