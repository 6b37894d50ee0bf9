"""Readers of the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .specs import SOURCE_SPECS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, read with its stored schema (no inference, no casts)."""
    spec = SOURCE_SPECS[name]
    return spark.read.schema(spec.schema).parquet(source_path(source_dir, name))


def load_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """All (or the named) source tables as lazy DataFrames keyed by table name."""
    return {n: read_source(spark, source_dir, n)
            for n in (SOURCE_SPECS if names is None else names)}


def source_paths(source_dir: str, names=None) -> list[str]:
    return [source_path(source_dir, n) for n in (SOURCE_SPECS if names is None else names)]
