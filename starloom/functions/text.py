"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._util import col

# Leading or trailing white space of any kind (spaces, tabs, Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    ``trim`` only removes spaces, so padded code books with tabs need this.
    """
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def truncate(c, width: int) -> Column:
    """Cut text to its first ``width`` characters (not bytes)."""
    return F.substring(col(c), 1, width)


def split_last(c, sep: str = ",") -> tuple[Column, Column]:
    """Split at the last ``sep``: (text before, text after); NULLs without one."""
    c = col(c)
    has = F.instr(c, sep) > 0
    before = F.when(has, F.regexp_extract(c, r"(?s)^(.*)" + _quote(sep), 1))
    after = F.when(has, F.substring_index(c, sep, -1))
    return before, after


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def replace_text(c, rules: list[tuple[str, str, bool]]) -> Column:
    """Apply (search, replacement, is_regex) rules in order; literal rules replace every occurrence."""
    c = col(c)
    for search, replacement, is_regex in rules:
        c = (F.regexp_replace(c, search, replacement) if is_regex
             else F.replace(c, F.lit(search), F.lit(replacement)))
    return c


# No escape holds another one's backslash, so undoing them in order brings back every text.
_LINE_ESCAPES = (("\\", "\\u005c"), ("\n", "\\n"), ("\r", "\\r"))


def escape_lines(c) -> Column:
    """The text on one line: line breaks as ``\\n`` and ``\\r``, a backslash as ``\\u005c``."""
    return replace_text(c, [(plain, escaped, False) for plain, escaped in _LINE_ESCAPES])


def unescape_lines(c) -> Column:
    """The text that ``escape_lines`` was given."""
    return replace_text(c, [(escaped, plain, False) for plain, escaped in reversed(_LINE_ESCAPES)])
