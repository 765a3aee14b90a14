"""Strict parsing of single-line CSV records and their field values.

Spark's CSV reader repairs malformed quoting, assigns fields by position, and casts leniently. That
is too permissive for a load that must account for every line, so these expressions validate first.

A `field` argument is a SQL string: a column name or an expression such as `fields[0]`. The
expressions here are also written in SQL, which builds the plan for a wide table several times
faster than the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^,"]*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_NEXT_FIELD = rf'\G"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'

# Value formats used by the source system.
_INTEGER = r"[+-]?[0-9]++"
_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC = _PLAIN_NUMBER + r"[eE][+-]?[0-9]++"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

_FORMATS = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DoubleType: _PLAIN_NUMBER,
    DecimalType: _PLAIN_NUMBER,
    DateType: _DATE,
    TimestampNTZType: _TIMESTAMP,
}

# Candidate types for schema inference, narrowest first. Each has one bit in a type mask.
INFERRED_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}


def split_fields(line: str) -> Column:
    """Split a record into fields and strip their outer quotes; null if the quoting is malformed.

    Escaped (doubled) quotes inside a field are left as is until the value is parsed.
    """
    return F.expr(_fields(line))


def split_header(header: str) -> Column:
    """Split a header into column names, with empty names as null; null if quoting is malformed."""
    return F.expr(f"transform({_fields(header)}, name -> {_unescape_sql('name')})")


def parse_field(field: str, data_type: DataType) -> Column:
    """Parse a field as `data_type`; null if it is empty, malformed or out of range."""
    return F.expr(_validated_cast_sql(field, data_type))


def cast_inferred_field(field: str, data_type: DataType) -> Column:
    """Cast a field to its inferred type, skipping the validation that inference already did."""
    return F.expr(_try_cast_sql(field, data_type))


def compatible_type_mask(field: str) -> Column:
    """Return a bitmask of the candidate types compatible with a field; null if it is empty.

    Aggregating a column's masks with `bit_and` gives the types compatible with all its values.
    """

    def parses_as_sql(type_name: str) -> str:
        return f"{_validated_cast_sql(field, INFERRED_TYPES[type_name])} IS NOT NULL"

    return F.expr(f"""
        CASE WHEN {_full_match_sql(field, _INTEGER)} THEN
            CASE WHEN try_cast({field} AS int) IS NOT NULL THEN {_build_type_mask("int", "bigint", "double")}
                 WHEN try_cast({field} AS bigint) IS NOT NULL THEN {_build_type_mask("bigint", "double")}
                 ELSE {_build_type_mask("double")} END
             WHEN {_full_match_sql(field, _PLAIN_NUMBER)} OR {parses_as_sql("double")} THEN {_build_type_mask("double")}
             WHEN {parses_as_sql("date")} THEN {_build_type_mask("date", "timestamp")}
             WHEN {parses_as_sql("timestamp")} THEN {_build_type_mask("timestamp")}
             WHEN {field} != '' THEN {_build_type_mask()} END
        """)


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a mask, or 'string' for a column with no values."""
    candidates = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _fields(line: str) -> str:
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {_full_match_sql(line, _RECORD)} THEN regexp_extract_all({line} || ',', r'{_NEXT_FIELD}')
        END
    """


def _unescape_sql(field: str) -> str:
    return f"""if({field} != '', replace({field}, '""', '"'), NULL)"""


def _try_cast_sql(field: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _unescape_sql(field)
    return f"try_cast({field} AS {data_type.simpleString()})"


def _validated_cast_sql(field: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _unescape_sql(field)
    if type(data_type) not in _FORMATS:
        raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}")
    pattern = _FORMATS[type(data_type)]
    fallback = (
        _scientific_cast_sql(field, data_type) if pattern == _PLAIN_NUMBER else "NULL"
    )
    return f"if({_full_match_sql(field, pattern)}, {_try_cast_sql(field, data_type)}, {fallback})"


def _scientific_cast_sql(field: str, data_type: DataType) -> str:
    """Build SQL to cast scientific notation with any exponent: 0 on underflow, null on overflow.

    The magnitude is checked as a double first, because rescaling 1E-99999999 would stall the task.
    """
    magnitude = f"abs(try_cast({field} AS double))"
    low, high = (
        ("1e-39", "1e39") if isinstance(data_type, DecimalType) else ("0", "'Infinity'")
    )
    return f"""
        CASE WHEN NOT {_full_match_sql(field, _SCIENTIFIC)} THEN NULL
             WHEN {magnitude} <= double({low}) THEN CAST(0 AS {data_type.simpleString()})
             WHEN {magnitude} < double({high}) THEN {_try_cast_sql(field, data_type)} END
    """


def _build_type_mask(*type_names: str) -> int:
    """Build the bitmask for the given types plus 'string', which is compatible with any value."""
    return sum(_TYPE_BITS[name] for name in (*type_names, "string"))
