"""Text helpers shared by the column functions.

Landed text is matched with the same white-space notion throughout: every
Unicode white-space character plus the four ASCII separator controls
(U+001C-U+001F), as in Python's ``str.strip``/``str.split``.  Spark's ``trim``
removes only the ASCII space, and Java's ``\\s`` misses the no-break space
unless ``(?U)`` is set, which looks up every character's properties; these
helpers spell the characters out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
"""Every white-space character."""

SPACE = (r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x20\x85\xa0"
         r"[\u1680-\u3000&&[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]]]")
"""A white-space character, as a Java pattern: one range test passes over most others."""


def strip(col: Column) -> Column:
    """Remove surrounding white space (any Unicode white space)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def has_text(col: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return col.rlike(rf"(?U)[^\s\x1c-\x1f]")


def tokens(col: Column) -> Column:
    """Split on white-space runs, ignoring leading and trailing white space."""
    return F.array_remove(F.split(col, f"{SPACE}+"), "")
