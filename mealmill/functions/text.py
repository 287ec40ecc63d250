"""Text normalization. Strings are compared by code point and accents are never normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    sort_array,
    transform,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; a plain ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Lowercase and trim a name for use as a lookup or grouping key."""
    return strip(lower(text))


def normalize_term(text: Column | str) -> Column:
    """Lowercase and trim a string, returning null if the result is empty."""
    return nullif(fold(text), lit(""))


def term_set(texts: Column | str) -> Column:
    """Normalize, deduplicate and sort an array's non-empty terms. Null input returns an empty array."""
    terms = array_except(
        transform(texts, lambda text: fold(text)), array(lit(""), lit(None))
    )
    return coalesce(sort_array(terms), array())


def or_default(value: Column | str, default: str | float) -> Column:
    """Replace nulls with ``default``. Empty strings are preserved."""
    return coalesce(value, lit(default))
