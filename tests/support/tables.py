"""Helpers to access Parquet test tables from plain Python and DuckDB, and to compare rows ignoring order."""

from collections import Counter
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloakfeed.sources.tables import SCHEMAS
from tests.support import brute_force


class Tables:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, rows_by_table: dict[str, list[dict]]) -> "Tables":
        for name, rows in rows_by_table.items():
            pq.write_table(_create_arrow_table(name, rows), folder / f"{name}.parquet")
        return cls(folder)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    @cached_property
    def lines(self) -> list[dict]:
        """Rows of ``change_lines`` with the reference validation result (``verdict``) and, if visible, the ``file``."""
        files = {
            file["file_id"]: file
            for file in self["landing_files"]
            if brute_force.is_visible(file["file_path"])
        }
        return [
            {
                **row,
                "verdict": brute_force.validate_line(row["line"]),
                "file": files.get(row["file_id"]),
            }
            for row in self["change_lines"]
        ]

    @cached_property
    def changes(self) -> list[dict]:
        """Valid rows of ``lines``, with their flattened envelope fields."""
        return [
            {**row, **row["verdict"].flat()}
            for row in self.lines
            if row["verdict"].reason is None
        ]

    @cached_property
    def lake_records(self) -> list[dict]:
        """Records parsed from the readable ``lake_files``, with their flattened envelope fields."""
        return [
            {
                **file,
                "record_no": record_no,
                "line": text,
                **brute_force.validate_line(text).flat(),
            }
            for file in self["lake_files"]
            for record_no, text in enumerate(
                brute_force.parse_lake_file(file["file_name"], file["content"]) or (),
                start=1,
            )
        ]


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``table``. Columns missing from ``rows`` are null."""
    return spark.createDataFrame(_create_arrow_table(table, rows), SCHEMAS[table])


def _create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[dict], **normalizers: Callable
) -> None:
    """Assert that the rows match on the columns of ``actual``, ignoring order.

    ``normalizers`` maps columns whose representation may vary to a function applied before comparing.
    """
    if isinstance(actual, DataFrame):
        columns, actual = actual.columns, collect_rows(actual)
    else:
        columns = list(actual[0]) if actual else []

    def normalize(column: str, value):
        if value is not None and column in normalizers:
            value = normalizers[column](value)
        return round(value, 9) if isinstance(value, float) else value

    def count_rows(rows: Iterable[dict]) -> Counter:
        return Counter(
            repr({column: normalize(column, row[column]) for column in columns})
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = sorted((actual_counts - expected_counts).elements())
    missing = sorted((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"
