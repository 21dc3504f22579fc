"""Column helpers for operators that add columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode_outer, lit


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(F.col("text"), lit(""))


def unused_column_prefix(df: DataFrame, base_name: str = "_work") -> str:
    """Return a prefix for temporary columns that no existing column name starts with."""
    existing_columns = [name.lower() for name in df.columns]
    candidates = (f"{base_name}{i}" for i in count())
    return next(
        prefix
        for prefix in candidates
        if not any(col.startswith(prefix) for col in existing_columns)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator to stop the optimizer from inlining it, so it is
    evaluated once per row regardless of how many filters and columns reference its fields.
    """
    temp_col = unused_column_prefix(df, "_fields")
    exploded_df = df.select("*", explode_outer(array(struct_col)).alias(temp_col))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def let_sql(result: str, **bindings: str) -> str:
    """Build a SQL let expression in which each binding is evaluated once and visible to later ones.

    Use this to hoist subexpressions out of a lambda body, which is re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def prefix_scan_sql(array_sql: str, combine: str = "{} + {}") -> str:
    """Build SQL for an inclusive prefix scan with an associative operation (a sum by default).

    Each pass doubles the range that an element covers, for O(n log n) work in total.
    Appending to an array in ``aggregate`` would be O(n^2).
    """
    combined_sql = combine.format("own", "covered[place - shiftleft(1, pass)]")
    return let_sql(
        f"""aggregate(
            sequence(0, int(log2(size(operands) + 1))),
            operands,
            (covered, pass) -> transform(
                covered, (own, place) -> if(place < shiftleft(1, pass), own, {combined_sql})))""",
        operands=array_sql,
    )


def utf32_substring_sql(utf32: str, start: str, end: str) -> str:
    """Build SQL that extracts the code points in ``[start, end)`` from UTF-32 encoded text.

    UTF-32 allows constant-time indexing, whereas ``substr`` on a string scans from the beginning.
    A byte-order mark is prepended because the decoder strips one leading BOM.
    """
    slice_sql = f"substr({utf32}, 4 * {start} + 1, 4 * greatest({end} - {start}, 0))"
    return f"decode(concat(X'0000FEFF', {slice_sql}), 'UTF-32')"
