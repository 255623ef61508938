"""Predefined queries taking ``(spark, sf_dir)``, where ``sf_dir`` holds the tables defined in ``sources.tables``.

Queries that call a service use in-process stubs, and queries that write output use a new directory under
``spark.checkpoint.dir``. The ``.sql`` files in ``sql/`` contain equivalent DuckDB queries for validation.
"""

from importlib.resources import files


def check_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL that produces the same rows as ``query_name``."""
    return files(__name__).joinpath("sql", f"{query_name}.sql").read_text()
