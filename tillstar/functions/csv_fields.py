"""RFC 4180 field splitting for a column that holds raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field and its terminating comma, matched against the line with a
# comma appended: a quoted field (doubled quotes inside) directly followed by
# the separator, or else an unquoted run of non-commas.  Every match consumes
# one separator, so empty fields are found at any position.  The possessive
# repeats keep the matcher's stack flat, however long a field is.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
QUOTED_FIELD = r'\A"(?:[^"]++|"")*+"\z'

# Characters removed around a field before it is typed.
BLANKS = " \t"


def raw_fields(line: Column) -> Column:
    """Array of the fields of ``line`` as written, quoted ones still quoted."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    quoted = field.startswith('"') & field.rlike(QUOTED_FIELD)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the unquoted fields of a CSV line (no trimming).

    A line without any quote character is split at every comma directly;
    only lines holding a quote go through the quote-aware pattern.
    """
    plain = F.split(line, ",", -1)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(F.transform(raw_fields(line), unquote))


def field(fields: Column, index: int) -> Column:
    """The ``index``-th field (0-based) or null when the line is shorter."""
    return F.get(fields, index)


def is_blank(line: Column) -> Column:
    """True for a line that is empty after removing spaces and tabs."""
    return trim_blanks(line) == ""


def trim_blanks(value: Column) -> Column:
    """Remove spaces and tabs around a field."""
    return F.btrim(value, F.lit(BLANKS))


def join_fields(*values: Column) -> Column:
    """Join text values into one CSV line, quoting under RFC 4180.

    A value holding a comma, quote or line break is quoted with inner quotes
    doubled; null becomes an empty field.
    """
    def quote(v: Column) -> Column:
        needs = v.rlike('[,"\r\n]')
        quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(needs, quoted).otherwise(v), F.lit(""))
    return F.concat_ws(",", *[quote(v) for v in values])
