"""Column functions that parse CSV records held in string columns.

The corpus files are header-less CSV with one record per line: comma
separated, a field that opens with ``"`` must close with the matching
``"`` and writes a quote as ``""``, and a quote inside an unquoted field is
a literal character. Spark's CSV reader gives no exact handle on which lines
are malformed (its answer changes with column pruning), so these helpers
classify and split lines with JVM regular expressions instead. Every
pattern uses possessive quantifiers, so even 100,000-character lines are
matched in one linear pass without backtracking or deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete quoted field: opening quote, any text with quotes doubled,
# closing quote.
QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'

# One field of a single-line record: quoted, unquoted (may not start with a
# quote, may not hold a comma) or empty.
LINE_FIELD = f'(?:{QUOTED_FIELD}|[^,"][^,]*+|)'

# A quoted field up to its closing quote, or to the end of the text if it has none.
_OPENED_FIELD = '"[^"]*+(?:""[^"]*+)*+'

# One field of a multi-line file record; unquoted fields stop at line ends.
FILE_FIELD = f'(?:{QUOTED_FIELD}|[^,"\\n][^,\\n]*+|)'

# All fields of a record but its last, with the comma after each.
_LEADING_FIELDS = f'(?:{FILE_FIELD},)*+'

# The rest of a line, without the CR of a CRLF.
_LINE_REST = '[^\\r\\n]*+(?:\\r(?!\\n)[^\\r\\n]*+)*+'

# A record of a multi-line file with its line end. It matches at any position,
# so each match starts where the last one ended and no text inside quotes is
# ever taken for a record: text after a closing quote runs to the line end, an
# unclosed quote to the end of the file.
FILE_RECORD = (f'({_LEADING_FIELDS}(?:{_OPENED_FIELD}(?:\\z|"{_LINE_REST})|(?!"){_LINE_REST}))'
               '(?:\\r?\\n|\\z)')

# Lines that end inside quotes: when the line begins outside, and when inside.
_OPENS_QUOTE = f'^{_LEADING_FIELDS}{_OPENED_FIELD}\\z'
_STAYS_QUOTED = f'^[^"]*+(?:""[^"]*+)*+(?:\\z|",{_LEADING_FIELDS}{_OPENED_FIELD}\\z)'

# A well-formed quoted field at the start of a field, followed by a comma or
# the end of the line. Removing these leaves a quote at a field start only
# when some quote is never closed or text follows a closing quote.
_QUOTED_AT_FIELD_START = f'(?<![^,]){QUOTED_FIELD}(?=,|\\z)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _masked(line: Column) -> Column:
    return F.regexp_replace(line, _QUOTED_AT_FIELD_START, "")


def is_unparsable(line: Column | str) -> Column:
    """True when a quote is never closed or text follows a closing quote."""
    return _masked(_col(line)).rlike('(?:^|,)"')


def field_count(line: Column | str) -> Column:
    """Number of fields of a parsable line (a blank line has one empty field)."""
    masked = _masked(_col(line))
    return F.length(masked) - F.length(F.replace(masked, F.lit(","), F.lit(""))) + 1


def unquote(field: Column) -> Column:
    """The value of one raw field: outer quotes removed, ``""`` read as ``"``."""
    return F.when(
        field.startswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def raw_field(line: Column | str, index: int) -> Column:
    """The raw text of field ``index`` (1-based) of a parsable line.

    Returns the empty string when the line has fewer fields.
    """
    pattern = "^" + f"(?:{LINE_FIELD},)" * (index - 1) + f"({LINE_FIELD})"
    return F.regexp_extract(_col(line), pattern, 1)


def field(line: Column | str, index: int) -> Column:
    """The value of field ``index`` (1-based) of a parsable line; empty is NULL."""
    value = unquote(raw_field(line, index))
    return F.when(value != "", value)


def file_records(body: Column | str) -> Column:
    """Split a whole CSV file into its records (array of raw record strings).

    Records end at LF or CRLF outside quotes; quoted fields may span lines. A
    record with text after a closing quote ends at the next line end, one with
    an unclosed quote at the end of the file. Blank lines are no records.
    """
    text = F.regexp_replace(_col(body), "(?:\\r?\\n|\\r)\\z", "")
    return F.filter(F.regexp_extract_all(text, F.lit(FILE_RECORD), 1), lambda r: r != "")


def opens_quote(line: Column | str) -> Column:
    """Whether a line that begins outside quotes ends inside a quoted field."""
    return _col(line).rlike(_OPENS_QUOTE)


def stays_quoted(line: Column | str) -> Column:
    """Whether a line that begins inside a quoted field ends inside one."""
    return _col(line).rlike(_STAYS_QUOTED)


def record_fields(record: Column | str) -> Column:
    """Split one file record into its field values; empty fields are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(f",({FILE_FIELD})"), 1)
    return F.transform(raw, lambda f: F.when(unquote(f) != "", unquote(f)))
