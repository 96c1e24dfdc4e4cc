"""Parsers for the string columns of an export. Malformed values return null, with or without ANSI mode.

Each parser takes a column name as ``cell``. Exports have dozens of columns, and one SQL expression per column is much
faster to build than the equivalent tree of ``Column`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?+[0-9]++\.?+[0-9]*+ *+\z"
_EXCESS_DECIMALS_PATTERN = (
    r"\A([ +.0-]*+[1-9](?:\.?[0-9]){14})(?<=\.[0-9]{1,400})[0-9]++"
)

_MONTHS = "January February March April May June July August September October November December".split()
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_NAME_DATE_PATTERN = (
    rf"(?i)\A(?:[a-z]{{3}}|{'|'.join(_MONTHS)}) [0-9]{{1,2}}, (?!0000)[0-9]{{4}}\z"
)


def parse_double(cell: str) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    return F.expr(_parse_double_sql(cell, cell))


def parse_integer(cell: str) -> Column:
    """Parse a number as in :func:`parse_double` and truncate it to an integer. Return null on 32-bit overflow."""
    # Drop decimals beyond 15 significant digits so the intermediate cast to double cannot round the value up.
    truncated = f"regexp_replace({cell}, r'{_EXCESS_DECIMALS_PATTERN}', '$1')"
    return F.expr(f"try_cast({_parse_double_sql(cell, truncated)} AS int)")


def parse_dollars(cell: str) -> Column:
    """Parse amounts like ``$1,250,000`` or ``-$12.50``, truncating cents. Exact within 64 bits; null on overflow."""
    amount = f"replace(replace({cell}, '$'), ',')"
    return F.expr(f"""
        CASE WHEN {amount} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN try_cast(substring_index({amount}, '.', 1) AS bigint)
             WHEN {amount} RLIKE r'{NUMBER_PATTERN}' THEN try_cast(try_cast({amount} AS decimal(38, 19)) AS bigint) END
    """)


def parse_date(cell: str) -> Column:
    """Parse a valid date formatted like ``APR 05, 2019``, ``April 5, 2019`` (case-insensitive) or ``2019-04-05``.

    Dates with month names are first converted to ISO format, so the cast is independent of the session's time zone
    and time parser policy.
    """
    month = f"find_in_set(upper(left({cell}, 3)), '{','.join(name[:3].upper() for name in _MONTHS)}')"
    day = f"substring_index(substring_index({cell}, ',', 1), ' ', -1)"
    return F.expr(f"""
        try_cast(CASE WHEN {cell} RLIKE r'{_MONTH_NAME_DATE_PATTERN}' THEN concat_ws('-', right({cell}, 4), {month}, {day})
                      WHEN {cell} RLIKE r'{_ISO_DATE_PATTERN}' THEN {cell} END AS date)
    """)


def _parse_double_sql(cell: str, fallback_sql: str) -> str:
    """Build SQL to parse ``cell`` as a double, using ``fallback_sql`` for long, padded or exponent-form numbers."""
    # Spark's cast also accepts 'NaN', '5d' and '0x1p3', but rejects them once an exponent is appended. This lets
    # typical values (starting with a sign, decimal point or digit) skip a regex several times slower than the cast.
    use_fast_path = f"{cell} >= '+' AND {cell} < ':' AND octet_length({cell}) < 16"
    fast_path = f"if({use_fast_path}, try_cast(concat({cell}, 'e0') AS double), NULL)"
    value = f"coalesce({fast_path}, if({cell} RLIKE r'{NUMBER_PATTERN}', try_cast({fallback_sql} AS double), NULL))"
    # Overflow becomes null because 0 * infinity is NaN. Referencing the value twice also makes Spark's codegen move it
    # to a separate method; inlined for every column, the generated code would be too large for the JVM to compile.
    return f"nanvl({value} + 0 * {value}, NULL)"
