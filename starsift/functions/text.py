"""Tokenization, n-grams, version sorting, and validation and cleanup of model translations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
)

from starsift.vocabulary import TRANSLATION_FORMAT

# Translation delimiters, in removal order: removing one can create an occurrence of the next.
TRANSLATION_WRAPPING = ("[", "EN:", "]", '"')

_SPACE = r"\p{IsWhite_Space}"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # The lookbehind ensures each inner run of whitespace is tried once, keeping the match linear.
    return regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def clean_translation(reply: Column) -> Column:
    """Remove delimiters, quotes and surrounding whitespace from a translation for display."""
    for delimiter in TRANSLATION_WRAPPING:
        reply = replace(reply, lit(delimiter))
    return strip_space(reply)


def is_valid_translation(reply: Column) -> Column:
    """Return whether the entire reply matches the requested format; null for a null reply."""
    return reply.rlike(rf"\A{TRANSLATION_FORMAT}\z")


def text_key(text: Column) -> Column:
    """Normalize case and whitespace to build a key for matching duplicate texts."""
    return trim(regexp_replace(lower(text), f"{_SPACE}+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (maximal runs of Unicode letters), preserving order."""
    # Lowercase after finding word boundaries, since lowercasing can introduce combining marks.
    normalized = lower(regexp_replace(text, r"[^\p{L} ]+", " "))
    return array_remove(split(normalized, " "), "")


def distinct_words(text: Column) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def has_word(text: Column) -> Column:
    """Return whether the text contains a Unicode letter."""
    return text.rlike(r"\p{L}")


def word_ngrams(tokens: Column, length: int) -> Column:
    """Return all n-grams of `length` tokens as an array of structs. Pass a plain array column."""
    num_ngrams = greatest(size(tokens) - (length - 1), lit(0))
    return arrays_zip(
        *[F.slice(tokens, start + 1, num_ngrams) for start in range(length)]
    )


def phrase(ngram: Column, length: int) -> Column:
    """Join the tokens of an n-gram from `word_ngrams` with single spaces."""
    return concat_ws(" ", *[ngram[str(index)] for index in range(length)])


def version_sort_key(version: Column) -> Column:
    """Return a sort key that compares a version's numeric components as integers of any size."""
    components = regexp_extract_all(version, lit("0*([0-9]+)"), 1)
    return transform(
        components, lambda n: struct(F.length(n).alias("size"), n.alias("digits"))
    )
