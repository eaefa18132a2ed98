"""Reference SQL definitions of the reports, which the tests run on DuckDB and compare with Spark.

Each definition specifies a report's expected output and is not optimized for scale. It lives in the
`sql` directory of the report's package and may use the CTEs in `operators/sql/layers.sql`.
"""

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Return a report's complete SQL statement, which queries views named after the input tables."""
    return prepend_layer_ctes(_read(package, name))


def prepend_layer_ctes(query: str) -> str:
    """Prepend the CTEs for bronze, silver and the other layers to a SELECT statement."""
    return f"{_read('operators', 'layers')}SELECT * FROM (\n{query}\n)"


def _read(package: str, name: str) -> str:
    return (
        files("rollbook")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
