"""Typed access to the raw input tables, with a schema check before any data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw inputs, as DDL. A reader keeps these columns in this order.
SCHEMAS: dict[str, str] = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, seq BIGINT",
    "title_lines": "line_no BIGINT, line STRING",
    "people": "id BIGINT, name STRING, age INT, num_friends BIGINT",
    "purchases": "customer_id BIGINT, product_id BIGINT, amount DOUBLE",
    "weather": ("station_id STRING, obs_date STRING, obs_type STRING, value INT, m_flag STRING, q_flag STRING, "
                "s_flag STRING, obs_time STRING"),
    "graph_lines": "line_no BIGINT, line STRING",
    "name_lines": "line_no BIGINT, line STRING",
    "book_lines": "line_no BIGINT, value STRING",
    "raw_files": "file_id BIGINT, layout STRING, encoding STRING, content BINARY",
}


class SchemaMismatch(ValueError):
    """Raised when an input lacks a declared column or carries it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def expected_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def require_schema(actual: T.StructType, expected: T.StructType, what: str = "input") -> None:
    """Fail unless every expected field exists in ``actual`` with the same data type (extra fields are allowed)."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table by name, check its schema against the declaration, and keep the declared columns.

    Only Parquet footers are read for the check, so a bad schema stops the job before any data is scanned.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    expected = expected_schema(name)
    require_schema(df.schema, expected, name)
    return df.select(*[f.name for f in expected.fields])


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like :func:`read_table` for a table stored at an explicit path (a file or a folder of Parquet files)."""
    df = spark.read.parquet(path)
    expected = expected_schema(name)
    require_schema(df.schema, expected, name)
    return df.select(*[f.name for f in expected.fields])


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across the cluster's cores when its scan yields fewer splits than there are cores.

    Meant for per-row-heavy work (regex tokenising) over a small, unsplittable file; a large input already has at
    least as many splits as cores, and is returned unchanged without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
