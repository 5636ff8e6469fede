"""Title and link extraction from HTML pages.

Every pattern consumes whole tags from left to right, so markup inside an attribute value is never
parsed as a tag. Quantifiers are possessive and an unclosed construct extends to the end of the page,
which keeps matching linear-time on malformed HTML.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

# Supported HTML entities. The ampersand comes last to avoid double decoding.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

# Start tag grammar. Attribute values may be double-quoted, single-quoted or unquoted.
_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_TAG = rf"<[a-z][^\s/>]*+{_ATTRIBUTES}>?"
_BEFORE_HREF = rf"<a{_NAME_END}(?:[\s/]++|(?!href\s*+=){_ATTRIBUTE})*+href\s*+=\s*+"


def _skip_to_pattern(start_pattern: str) -> str:
    """Build a regex that consumes text and whole tags from the previous match up to the next ``start_pattern``."""
    return rf"(?is)\G(?:[^<]++|(?!{start_pattern})(?:{_TAG}|<))*+"


# Group 1 captures the markup to keep in _IGNORED, the title text in _TITLE and the href value in _LINK.
_COMMENT = r"<!--.*?(?:-->|\z)"
_CODE = (
    rf"<(?<element>script|style){_ATTRIBUTES}.*?(?:</\k<element>{_NAME_END}[^>]*+>?|\z)"
)
_IGNORED = f"({_skip_to_pattern(f'<!--|<(?:script|style){_NAME_END}')})(?is:{_COMMENT}|{_CODE})"
_TITLE = (
    _skip_to_pattern(f"<title{_NAME_END}") + rf"<title{_ATTRIBUTES}(>.*?)</title\s*+>"
)
_LINK = _skip_to_pattern(_BEFORE_HREF) + f"{_BEFORE_HREF}({_VALUE}){_ATTRIBUTES}>"


def strip_non_content_markup(html: Column) -> Column:
    """Remove comments, scripts and styles from a page."""
    return regexp_replace(html, _IGNORED, "$1")


def decode_entities(text: Column) -> Column:
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def extract_title(markup: Column) -> Column:
    """Return the trimmed, decoded text of the first closed title element, or null if there is none."""
    # The capture includes the start tag's '>' to distinguish an empty title from a missing one.
    title_match = nullif(regexp_extract(markup, _TITLE, 1), lit(""))
    return decode_entities(regexp_extract(title_match, r"(?s)\A>\s*+(.*\S)?", 1))


def extract_hrefs(markup: Column) -> Column:
    """Return each link's raw href, including quotes, in document order. Decode them with ``decode_href``."""
    return regexp_extract_all(markup, lit(_LINK), 1)


def decode_href(href: Column) -> Column:
    """Unquote a value from ``extract_hrefs`` and decode its HTML entities."""
    is_quoted = href.startswith('"') | href.startswith("'")
    return decode_entities(
        when(is_quoted, substring(href, 2, length(href) - 2)).otherwise(href)
    )
