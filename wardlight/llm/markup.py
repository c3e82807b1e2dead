"""Column expressions that extract text and metadata from HTML and URLs. Null input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*+>)|&#?\w{1,32};"
_LANGUAGE_TAG_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_ROOT_LANGUAGE_PATTERN = rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_TAG_PATTERN}"
_META_LANGUAGE_PATTERN = (
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_TAG_PATTERN}"
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def visible_text(html: Column | str) -> Column:
    """Replace each tag, comment, script, style sheet and character reference with a space."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the primary language subtag of ``<html>``, falling back to a content-language ``<meta>`` element."""
    candidates = (
        regexp_extract(html, pattern, 1)
        for pattern in (_ROOT_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    )
    return lower(coalesce(*(nullif(tag, lit("")) for tag in candidates)))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, without user info, port or trailing dot."""
    return nullif(
        rtrim(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(".")), lit("")
    )
