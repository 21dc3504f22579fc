"""Column expressions shared by the jobs.

Each helper takes column names or SQL expressions and passes a single SQL string to Spark.
Composing them from ``Column`` operators costs a dozen JVM calls per operator, which in total
takes longer than processing a day of data. Helpers whose names end in ``_sql`` return the SQL
string itself, for use inside other expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def strings_sql(*texts: str) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in texts)
    return ", ".join(f"'{text}'" for text in escaped)
