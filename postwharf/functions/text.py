"""Extract words, tokens, hashtags and handles from post text. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    contains,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

# Equivalent to [^\p{L}\p{Nd}], but needs one table lookup instead of two.
_WORD_SEPARATOR_PATTERN = r"\P{javaLetterOrDigit}+"

# A # or @ prefix only matches at the start of the text or after ASCII whitespace. The lookbehind follows
# the prefix so that it is only evaluated where the prefix occurs.
_HASHTAG_PATTERN = r"#(?<!\S#)([\p{L}\p{Nd}_]+)"
_HANDLE_PATTERN = r"@(?<!\S@)([A-Za-z0-9_]+)"
_HASH_AFTER_SPACE_PATTERN = r"#(?<=\s#)"


def normalize_text(text: Column | str) -> Column:
    """Return the lowercased words joined by single spaces. A word is a run of Unicode letters and digits."""
    return lower(trim(regexp_replace(text, _WORD_SEPARATOR_PATTERN, " ")))


def pad_with_spaces(normalized_text: Column) -> Column:
    """Add a space at both ends of normalized text so that substring checks match whole words only."""
    return concat(lit(" "), normalized_text, lit(" "))


def words(text: Column | str) -> Column:
    """Split the text into lowercased words, preserving order."""
    return array_remove(split(normalize_text(text), " "), "")


def has_phrase(text: Column | str, phrase: str) -> Column:
    """Check whether the words of ``phrase`` appear consecutively in the text. A phrase with no words never matches."""
    search_phrase = normalize_text(lit(phrase))
    return (search_phrase != "") & pad_with_spaces(normalize_text(text)).contains(
        pad_with_spaces(search_phrase)
    )


def tokens(text: Column | str) -> Column:
    """Split the lowercased text on spaces, dropping empty tokens. Punctuation and line breaks are preserved."""
    return array_remove(split(lower(text), " "), "")


def hashtags(text: Column | str) -> Column:
    """Extract lowercased hashtags without the # prefix, preserving order and duplicates."""
    return _extract_lowercase_matches(
        _empty_unless_contains("#", text), _HASHTAG_PATTERN
    )


def handles(text: Column | str) -> Column:
    """Extract lowercased handles without the @ prefix, preserving order and duplicates."""
    return _extract_lowercase_matches(
        _empty_unless_contains("@", text), _HANDLE_PATTERN
    )


def hashtag_count(text: Column | str) -> Column:
    """Count the hashtags in the text."""
    return regexp_count(_empty_unless_contains("#", text), lit(_HASHTAG_PATTERN))


def spaced_hash_count(text: Column | str) -> Column:
    """Count # characters after whitespace. This classic hashtag count misses a leading hashtag and counts a bare #."""
    return regexp_count(
        _empty_unless_contains("#", text), lit(_HASH_AFTER_SPACE_PATTERN)
    )


def _empty_unless_contains(symbol: str, text: Column | str) -> Column:
    """Replace text that does not contain ``symbol`` with an empty string.

    Most texts lack the symbol, and a byte search rules them out much faster than a regular expression.
    """
    return when(~contains(text, lit(symbol)), "").otherwise(
        col(text) if isinstance(text, str) else text
    )


def _extract_lowercase_matches(text: Column, pattern: str) -> Column:
    return transform(
        regexp_extract_all(text, lit(pattern), 1), lambda match: lower(match)
    )
