"""Free-text normalization and tokenization. All functions take and return SQL expression strings."""

from __future__ import annotations

# The only characters outside A-Z that lowercase to a letter in a-z.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_KELVIN = "\N{KELVIN SIGN}"

# Matches leading and trailing whitespace, and anything but ASCII letters, the two above, digits and whitespace.
_STRIP_PATTERN = rf"(?U)\A\s++|(?<!\s)\s++\z|[^A-Za-z{_DOTTED_I}{_KELVIN}0-9\s]++"

# Fast path: most texts only need lowercasing, and this check is much cheaper than searching for _STRIP_PATTERN.
_PLAIN_TEXT_PATTERN = r"\A(?! )[a-z A-Z0-9]*+(?<! )\z"


def normalize_text(text: str) -> str:
    """Lowercase and trim the text, then remove all characters except a-z, digits and whitespace.

    Letters with locale-dependent lowercase forms are replaced before ``lower`` is applied.
    """
    stripped = f"regexp_replace(coalesce({text}, ''), r'{_STRIP_PATTERN}', '')"
    ascii_folded = f"replace(replace({stripped}, '{_DOTTED_I}', 'i'), '{_KELVIN}', 'k')"
    return f"lower(replace(IF({text} RLIKE r'{_PLAIN_TEXT_PATTERN}', {text}, {ascii_folded}), 'I', 'i'))"


def tokenize(clean_text: str) -> str:
    """Split normalized text into an ordered array of tokens."""
    return f"regexp_extract_all({clean_text}, '[a-z0-9]+', 0)"
