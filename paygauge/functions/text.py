"""Normalize posting text from HTML to lowercase words separated by single spaces.

The rules are lossy and order-dependent: tags are removed without inserting a space, entities are not
decoded, and letters outside basic Latin and Cyrillic act as word separators. Saved models were trained on
text cleaned in exactly this way, so changing any rule requires retraining.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class contents: Unicode whitespace plus the four separator control characters
# (Java's \s is ASCII only), and word characters.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
_WORD_CHARACTERS = "a-zA-Z0-9а-яА-Я"
_LOWER_WORD_CHARACTERS = "a-z0-9а-я"

# Patterns to remove: single-line HTML tags, URLs, and the name of the &quot; entity.
# The capture groups consume and preserve an unclosed tag, so later "<" characters do not rescan the line.
_TAG = r"<(?:[^>\n]*+>|(?<=(<))([^>\n]*+))"
_URL = rf"https?://[^{WHITE_SPACE}]+"
_ENTITY_RESIDUE = "quot"


def lowercase(text: Column) -> Column:
    """Convert to lowercase using locale-independent Unicode rules."""
    return F.lower(text)


def strip_html(text: Column) -> Column:
    """Remove HTML tags, matched from ``<`` through the next ``>`` with no line feed in between."""
    return F.regexp_replace(text, _TAG, "$1$2")


def strip_urls(text: Column) -> Column:
    """Remove HTTP and HTTPS URLs, matched up to the next whitespace."""
    return F.regexp_replace(text, _URL, "")


def keep_alphanumeric(text: Column) -> Column:
    """Replace every character other than a digit or a basic Latin or Cyrillic letter with a space."""
    return F.regexp_replace(text, f"[^ {_WORD_CHARACTERS}]", " ")


def drop_entity_residue(text: Column) -> Column:
    """Remove every occurrence of the substring ``quot`` in a single pass."""
    return F.replace(text, F.lit(_ENTITY_RESIDUE))


def squeeze_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, "  +", " "))


def remove_stop_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from space-separated text, preserving word order and duplicates."""
    return F.array_join(_remove_words(F.split(text, " "), ["", *stop_words]), " ")


def cleaning_rules(stop_words: Sequence[str]) -> dict[str, Callable[[Column], Column]]:
    """Return the seven cleaning rules keyed by name, in the order they are applied."""
    return {
        "lowercase": lowercase,
        "strip_html": strip_html,
        "strip_urls": strip_urls,
        "keep_alphanumeric": keep_alphanumeric,
        "drop_entity_residue": drop_entity_residue,
        "squeeze_spaces": squeeze_spaces,
        "remove_stop_words": partial(remove_stop_words, stop_words=stop_words),
    }


def clean_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Clean and tokenize text into an array of words, equivalent to applying all ``cleaning_rules``.

    Extracting runs of word characters covers three rules in a single pass. The entity residue
    contains only word characters, so removing it first produces the same tokens.
    """
    stripped = drop_entity_residue(strip_urls(strip_html(lowercase(text))))
    return _remove_words(
        F.regexp_extract_all(stripped, F.lit(f"[{_LOWER_WORD_CHARACTERS}]+"), 0),
        stop_words,
    )


def normalize_text(text: Column, stop_words: Sequence[str]) -> Column:
    """Return the cleaned text, or an empty string if no words remain. Nulls are preserved."""
    return F.array_join(clean_words(text, stop_words), " ")


def concat_text(title: Column, description: Column) -> Column:
    """Build the text encoder input by joining the title and description with a space, skipping nulls."""
    return F.concat_ws(" ", title, description)


def _remove_words(words: Column, stop_words: Sequence[str]) -> Column:
    """Filter with one SQL NOT IN list, which becomes a hash set and is much faster to build than per-word literals."""
    if not stop_words:
        return words
    literals = (
        f"'{word}'" if word.isalnum() else f"string(X'{word.encode().hex()}')"
        for word in stop_words
    )
    return F.call_function(
        "filter", words, F.expr(f"word -> word NOT IN ({', '.join(literals)})")
    )
