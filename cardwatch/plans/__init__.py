"""Jobs that read a data folder and return DataFrames, and result SQL for their results."""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """SQL stating the result of a job, by job name (DuckDB dialect), over tables registered as views under
    their names. Used to test the Spark jobs against an independent statement of the answer."""
    folder = resources.files(__package__) / "sql"
    sql = {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    # A run that was stopped and resumed ends like one that was not.
    return sql | {}
