"""Text expressions: tokens, terms, words and n-grams.

Java's ``\\w`` is ASCII-only, so terms use an explicit Unicode class of
letters, digits and underscore; Hangul, accented and other scripts stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: letters and digits of any script, and underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"
# A term has two or more word characters.
TERM_PATTERN = WORD_CLASS + "{2,}"
# A word is any maximal run of word characters.
WORD_PATTERN = WORD_CLASS + "+"

EMPTY_STRINGS = "array<string>"


def tokenize(text: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Trailing white space is dropped first; runs of white space give empty
    tokens and leading white space a leading empty token.  Text made only of
    white space gives ``[]``; the empty text gives ``[""]``.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, r"\s+\z", "")
    return F.when(text.isNull(), F.lit(None)).when(
        (F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast(EMPTY_STRINGS)
    ).otherwise(F.split(stripped, r"\s", -1))


def terms(text: Column) -> Column:
    """Terms of two or more word characters of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def words(text: Column) -> Column:
    """Words (maximal runs of word characters) of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An outer expression referenced inside a higher-order-function lambda is
    re-evaluated for every element; binding it to a lambda variable first
    evaluates it once per row.
    """
    return F.transform(F.array(value), body).getItem(0)


def _ngrams(t: Column, n: int) -> Column:
    """n-grams of an array bound to a lambda variable.

    The k-th n-gram joins elements k .. k+n-1; zipping the array with its
    copies shifted by 1 .. n-1 builds all of them without slicing per n-gram.
    """
    if n == 1:
        return t
    size = F.size(t)
    out = t
    for shift in range(1, n):
        m = size - shift
        out = F.zip_with(F.slice(out, 1, m), F.slice(t, shift + 1, m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size >= n, out).otherwise(F.array().cast(EMPTY_STRINGS))


def ngrams(tokens: Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space; ``[]`` if too short."""
    return let(tokens, lambda t: _ngrams(t, n))


def phrases(tokens: Column, max_n: int) -> Column:
    """All 1- to ``max_n``-grams of the tokens, concatenated."""
    return let(tokens, lambda t: F.concat(*[_ngrams(t, n) for n in range(1, max_n + 1)]))


def whitespace_runs(text: Column) -> Column:
    """Chunks of the lower-cased text in which words are separated only by white space.

    The text is cut at every character that is neither a word character nor
    white space; inside a chunk, consecutive words are separated by white
    space alone.  Each chunk is returned as its list of words.
    """
    chunks = F.split(F.lower(text), r"[^\p{L}\p{N}_\s]+", -1)
    return F.transform(chunks, lambda c: F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0))


def spaced_ngrams(text: Column, max_n: int, distinct: bool = True) -> Column:
    """Word n-grams (n <= ``max_n``) whose words are separated only by white space.

    Distinct per text by default; with ``distinct=False`` every occurrence.
    """
    runs = whitespace_runs(text)
    grams = F.flatten(F.transform(runs, lambda ws: F.concat(*[_ngrams(ws, n) for n in range(1, max_n + 1)])))
    return F.array_distinct(grams) if distinct else grams
