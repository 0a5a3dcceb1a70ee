"""Column expressions for text: normalisation, stripping and tag parsing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (those with str.isspace()), in code point order.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces too)."""
    return F.btrim(col_(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only Unicode whitespace."""
    return F.length(unicode_strip(c)) == 0


def fold_yo(c: Column | str) -> Column:
    """Replace lower-case 'ё' with 'е' (upper-case 'Ё' is left alone)."""
    return F.replace(col_(c), F.lit("ё"), F.lit("е"))


def normalize_utm(c: Column | str) -> Column:
    """NULL to '', fold 'ё', trim ASCII spaces, lower-case -- in that order."""
    return F.lower(F.trim(fold_yo(F.coalesce(col_(c), F.lit("")))))


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def first_non_empty(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor ''."""
    return F.coalesce(*[empty_to_null(c) for c in cols])


def token_digits(text: Column | str, token: str) -> Column:
    """Digits after the first occurrence of `token` that is followed by a digit, else NULL.

    Tokens are unanchored on purpose: 'paid:1' holds 'aid:1'.
    """
    return empty_to_null(F.regexp_extract(col_(text), _regex_escape(token) + "([0-9]+)", 1))


def to_bigint(c: Column | str) -> Column:
    """Integer text as bigint; NULL for anything that is not a 64-bit integer."""
    return col_(c).try_cast("bigint")


def contains_any(c: Column | str, needles) -> Column:
    """True when the text contains any of `needles` (NULL text gives False).

    One regular expression references the text once, so the expression stays
    single even when Catalyst inlines it into a pushed-down filter.
    """
    pattern = "|".join(_regex_escape(n) for n in needles)
    return F.coalesce(col_(c).rlike(pattern), F.lit(False))


def like_anywhere(text: Column, pattern: Column) -> Column:
    """SQL `text LIKE '%' || pattern || '%'`, with the pattern's own '_' and '%' as wildcards; a backslash is itself."""
    literal = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(text, F.concat(F.lit("%"), literal, F.lit("%")))


def _regex_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)
