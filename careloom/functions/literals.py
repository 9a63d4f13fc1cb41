"""Convert Python values to Spark SQL literals.

``lit`` interprets a ``datetime`` in the system time zone, whereas the records store local
timestamps with no time zone. Rendering a codebook as one literal also takes only one JVM call.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql(value: object) -> str:
    """Render a number, string, date or datetime, or a list or mapping of them, as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value}'"
        case date():
            return f"DATE '{value}'"
        case Mapping():
            return "map" + sql_list(chain.from_iterable(value.items()))
        case list() | tuple():
            return "array" + sql_list(value)
    raise TypeError(f"No SQL literal for a {type(value).__name__}")


def sql_list(values: Iterable[object]) -> str:
    """Render values as a parenthesised SQL list, e.g. for an ``IN`` clause."""
    return "(" + ", ".join(map(sql, values)) + ")"


def literal(value: object) -> Column:
    """Create a literal column from a Python value."""
    return F.expr(sql(value))
