"""Column expressions for tokenising text.

Two tokenisers exist. Whitespace tokens are maximal runs of characters other
than space, tab, line feed, carriage return and form feed, so punctuation,
vertical tab and no-break space stay inside tokens. Letter words are maximal
runs of ASCII letters; every other character separates them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, FF.
WHITESPACE_TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
# A letter word: a maximal run of ASCII letters.
LETTER_WORD_PATTERN = "[A-Za-z]+"
# The first letter of each letter word.
WORD_INITIAL_PATTERN = "(?<![A-Za-z])[A-Za-z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the whitespace tokens of ``text``, empty for null text."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def letter_words(text: Column | str) -> Column:
    """Array of the ASCII-letter words of ``text``, empty for null text."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(LETTER_WORD_PATTERN), 0)


def word_initials(text: Column | str) -> Column:
    """Array of the first letters of the words of ``text``, case kept."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(WORD_INITIAL_PATTERN), 0)


def initials_text(text: Column | str) -> Column:
    """The initials of the words as a short text of its own, which has the same initials."""
    return F.array_join(word_initials(text), " ")


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def last_items(arr: Column | str, k: int) -> Column:
    """The last ``k`` elements of an array (all of them if it is shorter)."""
    a = _col(arr)
    if k <= 0:
        return F.slice(a, 1, 0)
    return F.slice(a, F.greatest(F.size(a) - k + 1, F.lit(1)), k)


def ngrams(arr: Column | str, n: int) -> Column:
    """Array of the space-joined windows of ``n`` consecutive elements.

    An array shorter than ``n`` gives an empty array; the size guard matters
    because ``sequence(1, 0)`` counts down rather than being empty. Pass a
    column reference: the array is read once per window, so a computed array
    expression would be evaluated again for every window.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    a = _col(arr)
    windows = F.transform(
        F.sequence(F.lit(1), F.size(a) - n + 1),
        lambda i: F.array_join(F.slice(a, i, n), " "),
    )
    return F.when(F.size(a) >= n, windows).otherwise(F.array().cast("array<string>"))
