"""Reference weather page extraction that builds each page's element tree with an HTML parser."""

import re
from calendar import monthrange
from datetime import date
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
# Open elements that each start tag implicitly closes, up to the nearest enclosing list or table.
_IMPLIED_END_TAGS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}


class _HTMLTreeBuilder(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.open = [Element("page")]
        self.feed(html or "")
        self.root = self.open[0]

    def _end(self, tags: set[str], boundary_tags: tuple[str, ...] = ()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in boundary_tags:
                return

    def handle_starttag(self, tag, attrs):
        self._end(_IMPLIED_END_TAGS.get(tag, set()), ("ul", "ol", "table"))
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self._end({tag})

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = data


def _find_by_classes(parents: list[Element], *class_names: str) -> list[Element]:
    descendants = (element for parent in parents for element in parent.iterfind(".//*"))
    return [
        e
        for e in descendants
        if set(class_names) <= set((e.get("class") or "").split())
    ]


def _extract_text(elements: list[Element]) -> str:
    return " ".join("".join(elements[0].itertext()).split()) if elements else ""


def _extract_temperature_text(elements: list[Element]) -> str:
    return _extract_text(elements).replace("°", "").strip()


def _parse_number(text: str) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def parse_calendar_rows(page: tuple) -> list[tuple]:
    """Return ``(page_id, city, date, phrase, high, low, precipitation)`` for each valid cell."""
    page_id, city, year, month, *_, html = page
    rows = []
    for cell in _find_by_classes(
        [_HTMLTreeBuilder(html).root], "calendar-day", "current-month", "history"
    ):
        day, phrase = (
            _extract_text(_find_by_classes([cell], class_name))
            for class_name in ("date", "phrase")
        )
        high, low = (
            _extract_temperature_text(
                _find_by_classes(_find_by_classes([cell], "temperature"), c)
            )
            for c in ("hi", "low")
        )
        precipitation = _extract_text(
            _find_by_classes(_find_by_classes([cell], "precipitation"), "wu-value")
        )
        is_valid_day = (
            re.fullmatch("[0-9]+", day) and 1 <= int(day) <= monthrange(year, month)[1]
        )
        if cell.tag == "li" and is_valid_day and phrase and high:
            readings = map(_parse_number, (high, low, precipitation))
            rows.append((page_id, city, date(year, month, int(day)), phrase, *readings))
    return rows


def parse_history_rows(page: tuple) -> list[tuple]:
    """Return one row per day in the observation table, in the ``parse_calendar_rows`` format."""
    page_id, city, year, month, *_, html = page
    table_rows = _HTMLTreeBuilder(html).root.iterfind(
        ".//lib-city-history-observation//tr"
    )
    cells_by_row = [row.findall("td") for row in table_rows]
    rows = []
    for day in range(1, monthrange(year, month)[1] + 1):
        cells = next(
            (
                row_cells
                for row_cells in cells_by_row
                if _extract_text(row_cells) == str(day)
            ),
            [],
        )
        if len(cells) >= 4:
            readings = (
                _parse_number(_extract_temperature_text(cells[n:])) for n in (2, 3, 4)
            )
            phrase = _extract_text(cells[1:]) or None
            rows.append((page_id, city, date(year, month, day), phrase, *readings))
    return rows


def get_latest_daily_weather(pages: list[tuple]) -> list[tuple]:
    """Return daily weather from the latest page with valid rows for each city and month."""
    rows_by_city_month = {}
    for page in sorted(pages, key=lambda page: (page[5], page[0])):
        if rows := parse_calendar_rows(page):
            rows_by_city_month[page[1:4]] = rows
    return [row[1:] for rows in rows_by_city_month.values() for row in rows]
