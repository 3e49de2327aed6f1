"""Helpers for comparing Spark results with DuckDB query results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carrylens.sources.inputs import SCHEMAS


def query_duckdb(sql: str, tables_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    *,
    ordered_by: tuple[str, ...] = (),
) -> None:
    """Assert that schemas and rows match, comparing doubles within a floating-point tolerance.

    Row order is ignored, except that the ``ordered_by`` columns must be in the same order.
    """
    actual, expected = (
        _strip_timezones(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n  is not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row}\n  is not\n{expected_row}"
    for name in ordered_by:
        assert (
            actual[name].to_pylist() == expected[name].to_pylist()
        ), f"{name} is out of order"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, with every scan's filters and columns untruncated."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
