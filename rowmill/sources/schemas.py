"""Persist payload schemas as JSON files, so that later loads can skip schema inference."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowmill.errors import InputNotFoundError
from rowmill.sources.files import HadoopFileSystem


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema in Spark's JSON format."""
    HadoopFileSystem(spark, path).write_json(path, schema.jsonValue())


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a saved schema for use as a load's ``schema`` or ``hints``."""
    schema_json = HadoopFileSystem(spark, path).read_json(path)
    if schema_json is None:
        raise InputNotFoundError(f"{path} holds no schema")
    return StructType.fromJson(schema_json)
