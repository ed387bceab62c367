"""Text normalisation rules of the cleaning step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of descriptions and countries: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000.  Tabs are kept on purpose.
STRIP_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def strip_spaces(c: Column) -> Column:
    """Remove the characters of STRIP_CHARS from both ends; NULL stays NULL."""
    return F.btrim(c, F.lit(STRIP_CHARS))


def clean_text(c: Column) -> Column:
    """Upper-case (ß becomes SS) and strip outer white space: the product name rule."""
    return strip_spaces(F.upper(c))
