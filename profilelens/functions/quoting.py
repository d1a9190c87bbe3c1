"""Safe quoting of identifiers and string literals in SQL expressions.

An expression with hundreds of constants is much faster to build as a SQL string than with the
Column API, since each column operation is a call from Python into the JVM.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Format a string as a SQL literal unaffected by escapes and ``${...}`` substitution."""
    if any(special in value for special in ("'", "\\", "${")):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(sql_string, values))


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal that is typed ``array<string>`` even when empty."""
    return F.expr(f"CAST(array({sql_string_list(values)}) AS array<string>)")


def sql_sum(terms: Sequence[str]) -> str:
    """Sum SQL expressions pairwise to avoid a deeply nested expression tree."""
    if len(terms) <= 2:
        return " + ".join(terms) or "0"
    mid = len(terms) // 2
    return f"({sql_sum(terms[:mid])}) + ({sql_sum(terms[mid:])})"
