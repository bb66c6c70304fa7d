"""Regex-based extraction of elements and text from saved HTML, evaluated in the JVM.

All other functions expect pages preprocessed by :func:`normalize_html`, which rewrites each tag as
``\\x01name classes\\x02`` so that quoted attribute values cannot be mistaken for markup. When
elements with the same tag name are nested, matching start and end tags are given the same number,
so complete elements can be matched at any depth. Omitted end tags and truncated input are
tolerated. Possessive quantifiers avoid backtracking and deep recursion on long pages.
"""

import re
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_ATTRIBUTE = r"""[^\s=>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_CLASS_ATTRIBUTE_PREFIX = (
    rf"(?:[\s/]*+(?!class[\s=]){_ATTRIBUTE})*+[\s/]*+class\s*+=\s*+"
)
_CLASSES = rf"""(?:{_CLASS_ATTRIBUTE_PREFIX}(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))|)"""
_COMMENT = "!--(?:[^-]++|-(?!->))*+(?:-->)?|[!?][^>]*+>?"
_SCRIPT = (
    rf"(script|style){_TAG_NAME_END}(?:[^<]++|<(?!/\1{_TAG_NAME_END}))*+(?:<[^>]*>)?"
)
_MARKUP = rf"(?i)<(?:{_COMMENT}|{_SCRIPT}|(/?[a-z][^\s/>]*+){_CLASSES}{_TAG_REST})"

_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_TAG_NUMBER = r"(?:/\d++)?+(?= )"
_NORMALIZED_TAG_REST = r"[^\x02]*+\x02"
_ENTITIES = sorted(html5, key=len)
_ENTITIES_WITHOUT_SEMICOLON = "|".join(
    name for name in reversed(_ENTITIES) if not name.endswith(";")
)
# Most weather readings end in a degree sign, and literal replacement is far cheaper than decoding.
_COMMON_ENTITIES = ("&#176;", "&deg;", "&nbsp;")
# Numeric character references in this range map to Windows-1252 characters.
_WINDOWS_CODES = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_CHARACTERS = "".join(unescape(f"&#{ord(code)};") for code in _WINDOWS_CODES)


def _until_end_tag_pattern(group: int) -> str:
    """Build a regex for content up to the end tag whose name and number ``group`` captured."""
    return rf"(?:[^\x01]++|\x01(?!/\{group} ))*+"


def _until_sibling_pattern(stop_tags: str, container_tags: str) -> str:
    """Build a regex for the content of an element with an optional end tag.

    Tags inside nested containers do not end the match.
    """
    nested = (
        rf"\x01((?:{container_tags}){_TAG_NUMBER}){_until_end_tag_pattern(2)}\x01?+"
    )
    return rf"((?:[^\x01]++|{nested}|\x01(?!/?(?:{stop_tags}|{container_tags})[/ ]))*+)"


def _has_classes_pattern(*classes: str) -> str:
    """Build lookaheads that require the current tag to have all the classes, as whole tokens."""
    return "".join(
        rf"(?=[^\x02]*\s(?-i:{re.escape(name)})[\s\x02])" for name in classes
    )


def _class_element_pattern(class_name: str) -> str:
    element = (
        rf"([^ /]++{_TAG_NUMBER}){_NORMALIZED_TAG_REST}({_until_end_tag_pattern(1)})"
    )
    return rf"\x01(?!/){_has_classes_pattern(class_name)}(?:(?i:{_VOID_TAGS}){_TAG_NUMBER}|{element})"


def normalize_html(html: Column) -> Column:
    """Normalize tags and strip comments, scripts and style sheets."""
    sanitized = F.replace(F.replace(html, F.lit("\x01")), F.lit("\x02"))
    return F.regexp_replace(sanitized, _MARKUP, "\x01$2 $3$4$5\x02")


def _number_nested_tags(fragments: Column, tag_pattern: str = "[^ /]++") -> Column:
    """Number the tag pairs matching ``tag_pattern`` in each fragment where same-name tags nest.

    Each pass numbers the elements that contain no unnumbered tag of the same name, until none
    remain.
    """
    until_same_tag = rf"(?i)\x01({tag_pattern})( (?:[^\x01]++|\x01(?!/?\1 ))*+)\x01"

    def number_innermost_tags(acc: Column, pass_index: Column) -> Column:
        replacement = F.format_string("\x01$1/%1$d$2\x01/$1/%1$d ", pass_index)
        size = F.octet_length(acc.part)
        updated = F.regexp_replace(
            acc.part, F.lit(rf"{until_same_tag}/\1 "), replacement
        ).alias("part")
        return F.when(size == acc.size, acc).otherwise(
            F.struct(updated, size.alias("size"))
        )

    def number_fragment_tags(fragment: Column) -> Column:
        passes = F.sequence(F.lit(0), F.regexp_count(fragment, F.lit("\x01/")))
        initial = F.struct(fragment.alias("part"), F.lit(0).alias("size"))
        numbered = F.aggregate(passes, initial, number_innermost_tags)
        return F.when(fragment.rlike(rf"{until_same_tag}\1 "), numbered.part).otherwise(
            fragment
        )

    return F.transform(fragments, number_fragment_tags)


def _extract_all(page: Column, container_tags: str, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(
        _number_nested_tags(F.array(page), container_tags)[0], F.lit(pattern), group
    )


def extract_list_items(page: Column, classes: tuple[str, ...]) -> Column:
    """Return an array with the content of each ``li`` element that has all the given classes."""
    pattern = rf"(?i)\x01li{_TAG_NUMBER}{_has_classes_pattern(*classes)}{_NORMALIZED_TAG_REST}(?={_until_sibling_pattern('li', 'ul|ol')})"
    return _number_nested_tags(_extract_all(page, "ul|ol", pattern, 1))


def extract_table_rows(page: Column) -> Column:
    """Return an array with the content of each ``tr`` element, including those in nested tables."""
    pattern = rf"(?i)\x01tr{_TAG_NUMBER}{_NORMALIZED_TAG_REST}(?={_until_sibling_pattern('tr|thead|tbody|tfoot', 'table')})"
    return _extract_all(page, "table", pattern, 1)


def extract_row_cells(row: Column) -> Column:
    """Return an array with the content of each top-level ``td`` element in a row."""
    pattern = rf"(?i)\x01td{_TAG_NUMBER}{_NORMALIZED_TAG_REST}{_until_sibling_pattern('td|th', 'table')}"
    return F.regexp_extract_all(row, F.lit(pattern), 1)


def extract_by_tag(page: Column, tag: str) -> Column:
    """Return the concatenated content of all elements with the given tag name."""
    pattern = rf"(?i)\x01({tag}{_TAG_NUMBER}){_NORMALIZED_TAG_REST}({_until_end_tag_pattern(1)})"
    return F.array_join(_extract_all(page, tag, pattern, 2), "")


def extract_by_class(item: Column, class_name: str) -> Column:
    """Return the concatenated content of all elements with the given class in a list item."""
    return F.array_join(
        F.regexp_extract_all(item, F.lit(_class_element_pattern(class_name)), 2), ""
    )


def extract_first_by_class(item: Column, class_name: str) -> Column:
    """Return the content of the first element with the given class, or an empty string if none."""
    return F.regexp_extract(item, _class_element_pattern(class_name), 2)


def _decode_entity(segment: Column) -> Column:
    """Decode the entity at the start of ``segment``, the text that follows an ampersand.

    If there is no entity, return the segment with its ampersand restored.
    """
    names, characters = (
        F.split(F.lit("\x01".join(values)), "\x01")
        for values in (_ENTITIES, map(html5.get, _ENTITIES))
    )

    def decode_named(pattern: str) -> Column:
        character = F.map_from_arrays(names, characters)[
            F.regexp_extract(segment, pattern, 0)
        ]
        return F.concat(character, F.regexp_replace(segment, pattern, ""))

    def decode_numeric(pattern: str, base: int) -> Column:
        code = F.conv(
            F.left(F.regexp_extract(segment, pattern, 1), F.lit(8)), base, 10
        ).cast("long")
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        utf32 = F.unhex(
            F.format_string("0000FEFF%08X", F.when(is_valid, code).otherwise(0xFFFD))
        )
        character = F.translate(
            F.decode(utf32, "UTF-32"), _WINDOWS_CODES, _WINDOWS_CHARACTERS
        )
        remainder = F.regexp_replace(segment, pattern, "")
        return F.when(segment.rlike(pattern), F.concat(character, remainder))

    return F.coalesce(
        decode_numeric("^#0*([0-9]+);?", 10),
        decode_numeric("(?i)^#x0*([0-9a-f]+);?", 16),
        decode_named("^[A-Za-z0-9]++;"),
        decode_named(f"^(?:{_ENTITIES_WITHOUT_SEMICOLON})"),
        F.concat(F.lit("&"), segment),
    )


def _split_on_entities(text: Column) -> Column:
    """Replace the common entities, then split the text on the remaining ampersands."""
    for entity in _COMMON_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(unescape(entity)))
    return F.split(text, "&")


def extract_text(page: Column) -> Column:
    """Extract the visible text: strip tags, decode entities, and collapse and trim whitespace."""
    segments = _split_on_entities(
        F.regexp_replace(page, rf"\x01{_NORMALIZED_TAG_REST}", "")
    )
    decoded = F.transform(
        segments,
        lambda segment, i: F.when(i == 0, segment).otherwise(_decode_entity(segment)),
    )
    return F.trim(F.regexp_replace(F.array_join(decoded, ""), r"(?U)\s++", " "))
