"""Helpers for writing, reading and comparing small test tables."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfgrade.scaling.sizes import MASK_LIMIT_SETTING
from shelfgrade.sources.schemas import TABLE_SCHEMAS

# Disable automatic broadcast joins and AQE coalescing of small shuffle partitions.
LARGE_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Also disable row mask broadcasts.
HUGE_SCALE = {**LARGE_SCALE, MASK_LIMIT_SETTING: "0"}
SCALES = {"small": {}, "large": LARGE_SCALE, "huge": HUGE_SCALE}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(days: float, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 00:00 UTC on Sunday, 7 January 2024."""
    return datetime(2024, 1, 7, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_archive(root: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file with the given rows to each named table under ``root``."""
    for name, rows in tables.items():
        fields = (field.split() for field in TABLE_SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = root / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(root)


def read_table_rows(root: str, name: str) -> list[tuple]:
    """Read the rows of an input table without Spark."""
    return collect_rows(pq.read_table(f"{root}/{name}.parquet"))


def run_sql(root: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an archive."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(root, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples with timezone-aware timestamps."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order. Doubles use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left!r} != {right!r}"
    min_len = min(len(actual), len(expected))
    assert len(actual) == len(
        expected
    ), f"extra: {actual[min_len:][:3]}, missing: {expected[min_len:][:3]}"


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_floats = (value for value in row if not isinstance(value, float))
    reprs = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    return reprs, [value for value in row if isinstance(value, float)]
