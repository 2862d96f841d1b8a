"""Column expressions for raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character with the Unicode White_Space property (space, tab, no-break
# space, line and paragraph separators, ...).
WHITE_SPACE = r"\p{IsWhite_Space}"
WHITE_SPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
NUMBER = r"-?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def strip_white_space(text: Column) -> Column:
    """Remove every white-space character, Unicode spaces included."""
    return F.regexp_replace(text, WHITE_SPACE + "+", "")


def trim_white_space(text: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.trim(text, F.lit(WHITE_SPACE_CHARACTERS))


def key_pattern(key: str) -> str:
    """Regex for a quoted JSON key followed by optional white space and a colon."""
    return '"' + _escape(key) + '"' + WHITE_SPACE + "*:"


def _escape(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def has_key(line: Column, key: str) -> Column:
    """True when the line holds the quoted key and a colon (case-sensitive)."""
    return line.rlike(key_pattern(key))


def text_after_key(line: Column, key: str) -> Column:
    """What follows the quoted key's colon, up to the first comma, trimmed.

    Null when the line does not hold the key.
    """
    after = F.regexp_extract(line, key_pattern(key) + "([^,]*)", 1)
    return F.when(has_key(line, key), trim_white_space(after))


def number_text(text: Column) -> Column:
    """A number, optionally wrapped in double quotes, as a double; else null."""
    unquoted = F.regexp_extract(text, r'^"?(' + NUMBER + r')"?$', 1)
    return F.when(unquoted != "", unquoted.try_cast("double"))


def number_after_key(line: Column, key: str) -> Column:
    """The number right after the key's colon (optional spaces and double quotes)."""
    pattern = key_pattern(key) + WHITE_SPACE + '*"?(' + NUMBER + ')'
    found = F.regexp_extract(line, pattern, 1)
    return F.when(found != "", found.try_cast("double"))


def split_words(text: Column) -> Column:
    """Words split on every single space (U+0020), keeping empty words."""
    return F.split(text, " ", -1)
