"""Parse dates and integers from strings, returning null for invalid input.

Each cast is guarded by a regex because Spark's casts are too permissive: they accept a bare year
as a date and ``1e3`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

_YEAR_FIRST = r"^ *(?!0000)\d{4}([-/])\d{1,2}\1\d{1,2}(?:[T ]|\z)"
_DAY_FIRST = r"^ *(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) *\z"
_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++) *\z"


def year_first_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` or ``yyyy/M/d`` date, ignoring any suffix after a ``T`` or a space."""
    normalised = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_YEAR_FIRST), normalised.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date."""
    reordered = regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST), reordered.try_cast("date"))


def whole_number(text: Column) -> Column:
    """Parse a decimal string as an int, rounding half away from zero. Return null on overflow."""
    return when(text.rlike(_DECIMAL), text.try_cast("decimal(10,0)").try_cast("int"))
