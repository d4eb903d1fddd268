"""Text parsing expressions: CSV cells, header names, numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: a double-quoted run (with "" as an
# escaped quote) or anything up to the next comma.
_CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"

# Characters kept in a sanitized header name: Unicode letters, digits, underscore.
NAME_DISALLOWED = r"[^\p{L}\p{Nd}_]"


def unquote(cell: Column) -> Column:
    """Strip one level of CSV double quotes and undo doubled quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    return F.when(quoted, _strip_quotes(cell)).otherwise(cell)


def _strip_quotes(cell: Column) -> Column:
    body = F.regexp_replace(F.regexp_replace(cell, r'^"', ""), r'"$', "")
    return F.regexp_replace(body, '""', '"')


def csv_cells(line: Column) -> Column:
    """Split one CSV line (comma separated, double-quote quoting) into cells.

    An empty line gives one empty cell; a trailing comma gives a trailing
    empty cell.  Quotes are removed from quoted cells.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), without_cr(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, unquote)


def without_cr(line: Column) -> Column:
    """The line without a trailing carriage return (files written with CRLF endings)."""
    return F.regexp_replace(line, "\r$", "")


def is_decimal(text: Column) -> Column:
    """True when ``text`` (surrounding spaces ignored) is a decimal number."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: Column, nan_text: bool = True) -> Column:
    """Decimal text to double; ``NaN`` text to NaN when ``nan_text``; else null."""
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    if nan_text:
        parsed = F.when(trimmed == "NaN", F.lit(float("nan"))).otherwise(parsed)
    return parsed


def is_whole_number(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def sanitize_name(raw: Column) -> Column:
    """Replace every character that is not a letter, digit or underscore by ``_``."""
    return F.regexp_replace(raw, NAME_DISALLOWED, "_")


def normalize_label(text: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode)."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def digits_or_null(text: Column) -> Column:
    """The integer in ``text`` when it is made of digits only, else null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
