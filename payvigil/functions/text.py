"""String expressions for email addresses, cardholder names and ordinal encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"\P{IsWhite_Space}+"
_DIGIT_PATTERN = r"\p{Nd}"

_MIN_NAME_LENGTH = 3
_EMAIL_STEM_LENGTH = 5


def email_local(email: Column | str) -> Column:
    """Return the text before the first '@', the whole string if there is no '@', or an empty string for null."""
    return F.coalesce(F.substring_index(email, "@", 1), F.lit(""))


def email_domain(email: Column | str) -> Column:
    """Return the text between the first '@' and the next '@' or the end, or null if there is no '@'."""
    return F.get(F.split(email, "@"), 1)


def digit_count(text: Column | str) -> Column:
    """Count Unicode decimal digits."""
    return F.regexp_count(text, F.lit(_DIGIT_PATTERN))


def word_count(text: Column | str) -> Column:
    """Count words separated by Unicode whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0))


def ordinal_code(value: Column, categories: Sequence[str]) -> Column:
    """Encode `value` as its zero-based index in `categories`. Unknown and null values map to `len(categories)`."""
    matches = [
        F.when(value == category, code) for code, category in enumerate(categories)
    ]
    return F.coalesce(*matches, F.lit(len(categories)))


def email_resembles_name(email: Column | str, name: Column | str) -> Column:
    """Check if the name contains the first letters of the email's local part, or that part contains a name token."""
    local_letters = F.regexp_replace(F.lower(email_local(email)), "[^a-z]", "")
    name_lower = F.lower(name)
    word_in_address = F.exists(
        F.regexp_extract_all(name_lower, F.lit(_WORD_PATTERN), 0),
        lambda word: (F.length(word) >= _MIN_NAME_LENGTH)
        & local_letters.contains(word),
    )
    has_min_length = (F.length(local_letters) >= _MIN_NAME_LENGTH) & (
        F.length(name_lower) >= _MIN_NAME_LENGTH
    )
    return has_min_length & (
        name_lower.contains(F.substring(local_letters, 1, _EMAIL_STEM_LENGTH))
        | word_in_address
    )
