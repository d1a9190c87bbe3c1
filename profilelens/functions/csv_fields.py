"""RFC 4180 parsing of raw CSV records, and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so records of any length match in one pass without recursion.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_well_quoted(record: Column) -> Column:
    """Check that each field has no quotes or newlines, or is quoted with inner quotes doubled."""
    return record.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line is a valid record prefix that ends inside a quoted field."""
    return line.rlike(rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes and stopping at the first misquoted field."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_number(value: Column, data_type: str) -> Column:
    """Parse a string as "int", "bigint" or "float", returning null if invalid or out of range.

    A plain cast would also accept "NaN", "1f" or a tab-padded number.
    """
    pattern = DECIMAL_PATTERN if data_type == "float" else INTEGER_PATTERN
    number = F.when(value.rlike(rf"\A *{pattern} *\z"), value.try_cast(data_type))
    return (
        F.when(F.abs(number) < float("inf"), number) if data_type == "float" else number
    )
