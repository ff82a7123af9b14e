"""Extract anchors and meta tags from raw HTML using browser-style tokenization.

Each page is tokenized from the start, so tag-like text inside comments, scripts, styles and attribute values is
skipped. Every repeated group in the patterns is possessive: matching never backtracks, and takes linear time and
constant stack space on pages of any length, including truncated ones.
"""

from collections.abc import Sequence
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    str_to_map,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from newsloom.functions.binding import ColumnOrName, as_column, let
from newsloom.functions.text import collapse_whitespace

# Pseudo-attribute that selects an element's visible text, with markup stripped and whitespace collapsed.
TEXT = "text"

_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_VALUE = rf"""(?:"[^"]*"?|'[^']*'?|[^{_SPACE}>]*)"""
_ATTRIBUTE = rf"[^{_SPACE}/>=]+(?:[{_SPACE}]*+=[{_SPACE}]*{_VALUE})?"
_TAG_BODY = rf"(?:[^>=]+|=[{_SPACE}]*{_VALUE})*+"
_TAG = rf"</?[a-z]{_TAG_BODY}>?+"
_COMMENT = r"<!--(?:-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?+)"
_DECLARATION = r"<[!?/][^>]*+>?+"


def _raw_text_element_pattern(name: str) -> str:
    """Build a regex that matches a raw text element (such as script or style) up to its end tag."""
    return rf"<{name}{_NAME_END}{_TAG_BODY}(?:[^<]+|<(?!/{name}{_NAME_END}))*+"


_MARKUP = f"(?=<)(?:{_COMMENT}|{_raw_text_element_pattern('script')}|{_raw_text_element_pattern('style')}|{_TAG}|{_DECLARATION})"
_TOKEN = rf"(?:[^<]+|{_MARKUP}|<)"

_ENTITY = r"&(?:#[0-9]++;?+|#[xX][0-9a-fA-F]++;?+|[A-Za-z][A-Za-z0-9]*+;)"
_ENTITY_CODE_POINTS = {"apos": ord("'"), **name2codepoint}
_REPLACEMENT_CHARACTER = "\ufffd"
# Browsers decode the numeric entities 128 to 159 as Windows-1252, not as control characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)


def anchors(html: ColumnOrName, *fields: str) -> Column:
    """Return the page's anchors in document order as structs of the requested fields (attribute names or ``TEXT``).

    A missing attribute is null and one without a value is an empty string. An unclosed anchor ends at the next anchor.
    """
    return _extract_elements(
        html,
        "a",
        fields,
        content=rf"(?:(?!</?a{_NAME_END}){_TOKEN})*+" if TEXT in fields else "",
    )


def meta_tags(html: ColumnOrName, *attributes: str) -> Column:
    """Return the page's meta tags in document order as structs of the requested attributes."""
    return _extract_elements(html, "meta", attributes)


def has_class(classes: ColumnOrName, name: str) -> Column:
    """Check whether a ``class`` attribute contains the class ``name``."""
    return as_column(classes).rlike(rf"(?<![^{_SPACE}])\Q{name}\E(?![^{_SPACE}])")


def _extract_elements(
    html: ColumnOrName, tag: str, fields: Sequence[str], content: str = ""
) -> Column:
    start_tag_pattern = rf"<{tag}{_NAME_END}"
    pattern = rf"(?is)\G(?:(?!{start_tag_pattern}){_TOKEN})*+(?:({start_tag_pattern}{_TAG_BODY}>{content})|.*+)"
    elements = array_remove(regexp_extract_all(html, lit(pattern), 1), "")

    def extract_values(element: Column) -> Column:
        encoded_values = [
            (
                _strip_markup(element)
                if field == TEXT
                else _extract_attribute(element, field)
            )
            for field in fields
        ]
        return transform(array(*encoded_values), decode_entities)

    def build_struct(values: Column) -> Column:
        values_by_field = {field: values[index] for index, field in enumerate(fields)}
        return struct(
            *(
                (collapse_whitespace(value) if field == TEXT else value).alias(field)
                for field, value in values_by_field.items()
            )
        )

    return transform(transform(elements, extract_values), build_struct)


def _extract_attribute(element: Column, name: str) -> Column:
    """Return the value of the first attribute called ``name`` in an element's start tag."""
    name_pattern = rf"\Q{name}\E(?=[{_SPACE}/>=])"
    other_attributes_pattern = rf"(?:[{_SPACE}/=]++|(?!{name_pattern}){_ATTRIBUTE})*+"
    value_pattern = rf"""["']?+((?<=")[^"]*|(?<=')[^']*|[^{_SPACE}>]*)"""
    pattern = rf"(?i)\A<[^{_SPACE}/>]++{other_attributes_pattern}{name_pattern}(?:[{_SPACE}]*+=[{_SPACE}]*+{value_pattern})?"
    return get(regexp_extract_all(element, lit(pattern), 1), 0)


def _strip_markup(element: Column) -> Column:
    return regexp_replace(element, f"(?i){_MARKUP}([^<]*)", "$1")


def decode_entities(text: Column) -> Column:
    """Decode numeric and HTML 4 named entities in a single pass: ``&amp;lt;`` becomes ``&lt;``."""
    pieces = regexp_extract_all(text, lit(f"[^&]++|{_ENTITY}|&"), 0)
    return when(
        text.contains("&"), array_join(transform(pieces, _decode_entity), "")
    ).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    entity_map = str_to_map(
        lit(
            ",".join(
                f"&{name};:{chr(code)}" for name, code in _ENTITY_CODE_POINTS.items()
            )
        )
    )
    # Eight significant digits exceed the Unicode range in both decimal and hex, so longer numbers can be truncated.
    digits = regexp_extract(piece, "0*([0-9a-fA-F]{1,8})", 1)
    code_point = (
        when(piece.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("bigint")
    )
    return (
        when(piece.startswith("&#"), let(code_point, _decode_code_point))
        .when(piece.startswith("&"), coalesce(entity_map[piece], piece))
        .otherwise(piece)
    )


def _decode_code_point(code_point: Column) -> Column:
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    utf32 = unhex(format_string("0000FEFF%08X", code_point))
    return (
        when(
            code_point.between(0x80, 0x9F),
            substring(lit(_WINDOWS_1252), code_point - 0x7F, 1),
        )
        .when(is_valid_code_point, decode(utf32, "UTF-32"))
        .otherwise(_REPLACEMENT_CHARACTER)
    )
