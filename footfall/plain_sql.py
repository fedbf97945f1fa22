"""Reference SQL for the reports, run with DuckDB over a dataset's tables.

Most reports have a `.sql` file next to their code. It defines the result as simply as possible,
with exact counts where Spark uses sketches, and the tests validate the Spark output against it.
"""

from __future__ import annotations

from importlib.resources import files


def with_views(query: str) -> str:
    """Prepend the cleaned views in `sources/views.sql` to a query to form a complete statement."""
    views = files("footfall.sources").joinpath("views.sql").read_text()
    return f"{views}SELECT * FROM (\n{query})"


def load_statement(package: str, name: str) -> str:
    """Load `<name>.sql` from a package as a complete statement, including the views."""
    return with_views(files(package).joinpath(f"{name}.sql").read_text())
