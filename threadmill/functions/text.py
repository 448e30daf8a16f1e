"""Tokenize, trim and format text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\p{L}+"
HAS_LETTERS_MARKER = " "

# The Unicode White_Space characters and the four information separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The sentiment labels, from the lowest rating to the highest.
STAR_LABELS = ("1 star", "2 stars", "3 stars", "4 stars", "5 stars")


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def char_ngrams(text: Column | str) -> Column:
    """Extract letter unigrams and trigrams, with a space marking each word boundary.

    Character n-grams identify a language even from out-of-vocabulary words (Cavnar and Trenkle, 1994).
    """
    padded = F.concat(F.lit(" "), F.array_join(tokens(text), " "), F.lit(" "))
    unigrams = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}"), 0)
    return F.concat(unigrams, F.regexp_extract_all(padded, F.lit("(?=(...))."), 1))


def char_ngrams_with_marker(text: Column | str) -> Column:
    """Return :func:`char_ngrams`, appending :data:`HAS_LETTERS_MARKER` if the text contains letters."""
    has_letters = F.regexp_like(text, F.lit(TOKEN_PATTERN)).cast("int")
    return F.concat(
        char_ngrams(text), F.array_repeat(F.lit(HAS_LETTERS_MARKER), has_letters)
    )


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, preserving byte order marks and zero-width spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def format_percentage(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as ``3.12%``, rounding half to even."""
    return F.concat(F.format_number(numerator / denominator * 100, 2), F.lit("%"))


def stars(sentiment: Column) -> Column:
    """Map a sentiment label to a rating from 1 to 5, or null for any other value."""
    return F.nullif(F.array_position(F.lit(list(STAR_LABELS)), sentiment), F.lit(0))
