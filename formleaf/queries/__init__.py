"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is never modified. Jobs that write tables accept an ``output`` directory, which
defaults to a scratch directory that lasts until the application ends.

Where a job's result can be expressed in plain SQL, ``sql/<name>.sql`` holds a DuckDB reference
query that serves as a concise specification and a test oracle.
"""

from importlib import resources
from string import Template


def render_reference_sql(name: str) -> str:
    """Return the named reference query, with each ``$other`` placeholder expanded as a subquery."""
    template = Template(
        resources.files(__name__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )
    return template.substitute(
        {ref: f"({render_reference_sql(ref)})" for ref in template.get_identifiers()}
    )
