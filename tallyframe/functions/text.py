"""String expressions: stripping, strict integer checks and quote-aware CSV splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's Character.isWhitespace sees it (no-break spaces are not white space).
JAVA_SPACE = r"\p{javaWhitespace}"

# White space as Python's str.isspace sees it (no-break spaces are white space).
PY_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Comma-terminated CSV field: runs of plain characters or whole "quoted" segments.
# Quotes stay in the field; a comma splits only outside quotes.
_CSV_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def java_strip(c: Column) -> Column:
    """Strip leading and trailing Java white space (tabs included, no-break spaces kept)."""
    return F.regexp_replace(c, rf"^{JAVA_SPACE}+|{JAVA_SPACE}+\z", "")


def py_strip(c: Column) -> Column:
    """Strip leading and trailing white space the way Python's ``str.strip()`` does."""
    return F.regexp_replace(c, rf"^{PY_SPACE}+|{PY_SPACE}+\z", "")


def is_int64(stripped: Column) -> Column:
    """True when the text is an optional sign and ASCII digits that fit in 64 bits."""
    return stripped.rlike(_SIGNED_DIGITS) & stripped.try_cast("bigint").isNotNull()


def is_int32(stripped: Column) -> Column:
    """True when the text is an optional sign and ASCII digits that fit in 32 bits."""
    return stripped.rlike(_SIGNED_DIGITS) & stripped.try_cast("int").isNotNull()


def quote_count(c: Column) -> Column:
    """Number of double-quote characters in the text."""
    return F.length(c) - F.length(F.translate(c, '"', ""))


def split_unquoted_commas(c: Column) -> Column:
    """Split on every comma that is followed by an even number of quotes.

    Valid for lines with an even number of quotes; keeps empty fields and quotes.
    Lines without quotes take a plain split on the comma; the others one linear
    regex pass per line instead of a look-ahead per comma.
    """
    quoted = F.regexp_extract_all(F.concat(c, F.lit(",")), F.lit(_CSV_FIELD), 1)
    return F.when(F.instr(c, '"') == 0, F.split(c, ",", -1)).otherwise(quoted)
