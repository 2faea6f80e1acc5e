"""Reference DuckDB SQL for validating query results on small datasets.

Each statement is stored in the `sql` directory next to its Spark implementation and reads the
input tables by name. The statements favour clarity over speed and are not used by any Spark job.
"""

import re
from importlib import resources


def duckdb_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql`, expanding each `{{package/name}}` into a subquery."""
    template = (
        resources.files(f"hearthlake.{package}") / "sql" / f"{name}.sql"
    ).read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)/(\w+)\}\}",
        lambda match: f"({duckdb_sql(*match.groups())})",
        template,
    )
