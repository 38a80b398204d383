"""Text parsing expressions.

All of these are built-in Spark SQL expressions, so they run inside the JVM
and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set removed at both ends by "trim".
CTRL_CHARS = "".join(chr(i) for i in range(0x21))
# White space for "runs of white space": space, tab, LF, VT, FF and CR.
WHITESPACE_CHARS = " \t\n\x0b\f\r"
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

_INT_SHAPE = r"^[+-]?[0-9]+\z"
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctrl(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 at both ends (not only spaces)."""
    return F.btrim(_col(c), F.lit(CTRL_CHARS))


def drop_trailing(c: Column | str, chars: str) -> Column:
    """Remove every trailing separator character, so a split has no trailing empty fields."""
    return F.rtrim(_col(c), F.lit(chars))


def split_fields(c: Column | str, sep_chars: str, limit: int = -1) -> Column:
    """Split at a separator, dropping trailing empty fields.

    ``sep_chars`` is either one separator character, or the characters
    whose runs separate (white space). Inner and leading empty fields are
    kept, so a doubled separator shifts fields and a leading separator gives
    an empty first field.
    """
    pattern = _separator_pattern(sep_chars)
    if limit > 0:
        return F.split(_col(c), pattern, limit)
    return F.split(drop_trailing(c, sep_chars), pattern)


def _separator_pattern(sep_chars: str) -> str:
    if sep_chars == WHITESPACE_CHARS:
        return WHITESPACE_RUN
    if len(sep_chars) != 1:
        raise ValueError("a separator is one character, or the white-space set")
    return "\\" + sep_chars if sep_chars in "|.*+?^$()[]{}\\" else sep_chars


def strict_int(c: Column | str) -> Column:
    """An optional sign and ASCII digits within 32-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_SHAPE), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """ASCII digits (optional sign) within 64-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_SHAPE), c.try_cast("bigint"))


def strict_timestamp(c: Column | str) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' in ASCII digits forming a real time, else NULL.

    The shape test comes first because a plain cast also accepts
    single-digit fields and a 'T' separator.
    """
    c = _col(c)
    return F.when(c.rlike(_TS_SHAPE), c.try_cast("timestamp_ntz"))


def java_double_text(c: Column | str) -> Column:
    """A double as text in the shortest round-trip form ('92.0', '5.375')."""
    return _col(c).cast("string")
