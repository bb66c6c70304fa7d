"""Synthetic source tables for tests, including malformed lines and invalid pages."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import SCHEMAS

NAN = float("nan")
START_MONDAY = date(2015, 10, 5)
CITIES = ["Villa d'Ía", "North", " A/B=50% ", "north"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_at_offset(offset: int) -> date:
    """Return the date ``offset`` days after ``START_MONDAY``."""
    return START_MONDAY + timedelta(offset)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows of a source table as one Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each source table as a directory with one Parquet file; omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(
            folder / f"{table}.parquet" / "first.parquet", table, tables.get(table, [])
        )
    return str(folder)


def make_calendar_cell(
    day, phrase="Sunny", high="70°", low="50°", rain="0.10", classes=None
) -> str:
    """Build the HTML for one day of a weather calendar page."""
    return f"""<li class="{classes or "calendar-day current-month history"}">
        <div class="date">{day}</div><div class="phrase">{phrase}</div>
        <div class="temperature"><span class="hi">{high}</span><span class="low">{low}</span></div>
        <div class="precipitation"><span class="wu-value">{rain}</span> in</div></li>"""


def page(
    page_id: int, html: str | None, city="North", year=2016, month=2, hour=0
) -> tuple:
    """Build a row of the ``weather_pages`` table."""
    return (
        page_id,
        city,
        year,
        month,
        "https://weather.example/",
        datetime(2018, 1, 1, hour),
        html,
    )


def _make_sales_rows(rng: random.Random) -> list[tuple]:
    # Store 2 closes for a month, 3 is open one week and 4 four weeks; 77 is missing from `stores`.
    open_weeks = {
        13: range(30),
        2: [*range(3, 12), *range(16, 29)],
        3: [7],
        4: range(20, 24),
        5: range(22),
        77: range(10, 27),
    }
    units = [1.0, 1.0, 2.0, 3.0, 7.0, 0.125, 12.437, 0.0, -2.0, None, NAN]
    records = []
    for store, weeks in open_weeks.items():
        for item in rng.sample(range(100, 112), 1 if store == 5 else 8):
            sale_prob = rng.choice([0.04, 0.1, 0.25, 0.6])
            launch_week = rng.choice([0, 0, 0, 6, 15])
            for offset in (
                7 * week + weekday for week in weeks for weekday in range(7)
            ):
                if offset >= 7 * launch_week and rng.random() < sale_prob:
                    on_promotion = rng.choice([True, False, False, None])
                    records.append(
                        (
                            date_at_offset(offset),
                            store,
                            item,
                            rng.choice(units),
                            on_promotion,
                        )
                    )
    records += [(*record[:3], 9.0, True) for record in rng.sample(records, 20)]
    records += [
        (date_at_offset(0), 13, 900, 1e6, None),
        (date_at_offset(7 * 29), 13, 901, -1.0, False),
    ]
    rows = [(sale_id, *record) for sale_id, record in enumerate(records)]
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _make_holiday_rows(rng: random.Random) -> list[tuple]:
    holiday_types = [
        "Holiday",
        "Event",
        "Additional",
        "Transfer",
        "Bridge",
        "Work Day",
        "Feast",
        None,
    ]
    locales = [
        ("Local", CITIES[0]),
        ("Local", "North"),
        ("Local", "NORTH"),
        ("Regional", "North"),
        ("Regional", "South"),
        ("National", "Tavorenia"),
        ("National", "Elsewhere"),
        ("Local", None),
        (None, "North"),
    ]
    descriptions = [
        'Fair, "as moved"',
        " padded ",
        "two\nlines",
        "back\\slash",
        "#1",
        "",
        None,
    ]
    rows = [
        (
            date_at_offset(rng.randrange(210)),
            rng.choice(holiday_types),
            *rng.choice(locales),
        )
        + (rng.choice(descriptions), rng.choice([True, True, False, None]))
        for _ in range(110)
    ]
    return rows + rows[:3]


def _make_weather_rows(rng: random.Random) -> list[tuple]:
    phrases = [
        "Sunny",
        "Mostly Sunny",
        "Partly Cloudy",
        "Foggy",
        "Bad Weather",
        "SUNNY",
        "a,b",
        "",
    ]
    rows = [
        (
            city,
            date_at_offset(offset),
            rng.choice(phrases),
            rng.choice([70.0, 61.5, 80.0, None, NAN]),
        )
        + (
            None if offset < 50 else float(rng.randrange(-5, 50)),
            rng.choice([0.0, 0.25, None]),
        )
        for city in (CITIES[0], CITIES[2], CITIES[3], "")
        for offset in (*range(20, 80), *range(120, 190))
    ]
    last_week_only_row = ("North", date_at_offset(7 * 28), "Tornado", 50.0, 40.0, 1.0)
    return [*rows, *rows[:15], last_week_only_row]


def _make_feed_rows(sales: list[tuple]) -> list[tuple]:
    sale_id, sale_date, store, item = sales[0][:4]
    _, other_date, other_store, other_item = sales[1][:4]
    lines = [
        "id,date,store_nbr,item_nbr,unit_sales,onpromotion",
        f"{sale_id},{sale_date},{store},{item},,",
        f"0,{other_date},{other_store},{other_item},5,True",
        "90001,2016-06-01,13,100,2.5,True",
        "90001,2016-06-01,13,100,3.5,False",
        '"90002","2016-06-02","13","007","-1",""',
        "",
        "   ",
        "\ufeffid,date,store_nbr,item_nbr,unit_sales,onpromotion",
        "90003,2016-02-30,13,100,1,True",
        "90004,2016-06-01, 13,100,1,True",
        "90005,2016-06-01,13,１00,1,True",
        '90006,2016-06-01,13,100,"2,5",True',
        "90007,2016-06-01,13,100,1,true",
        '90008,2016-06-01,13,100,1,"True',
        "90009,2016-06-01,13,100,1,True,",
    ]
    return [(10 + n, "hub.csv", n + 1, line) for n, line in enumerate(lines)]


def _make_page_rows() -> list[tuple]:
    def make_month_html(*days, **readings) -> str:
        return "".join(make_calendar_cell(day, **readings) for day in days)

    table = "<table><tr><td>1</td><td>Rain</td><td>60</td><td>40</td></tr></table>"
    return [
        page(1, make_month_html(1, 2, 29), hour=1),
        page(
            2,
            make_month_html(2, 3, phrase="Foggy", high="60")
            + make_month_html(3, high="61"),
            hour=2,
        ),
        page(3, "<p>Choose your cookies</p>", hour=3),
        page(4, make_month_html(1, 2, phrase="Cloudy", low="--"), month=3),
        page(6, make_month_html(30, 31, phrase='Rain, "heavy"'), CITIES[0], 2015, 10),
        page(5, make_month_html(27, 28, 30), CITIES[0], 2015, 10),
        page(7, None, CITIES[0], 2015, 11),
        page(8, make_month_html(1), CITIES[0], 2012, 11),
        page(9, make_month_html(5, rain="T"), CITIES[2], 2017, 12),
        page(
            10,
            f"<lib-city-history-observation>{table}</lib-city-history-observation>",
            "Far",
        ),
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all source tables with nulls, duplicates, gaps and unmatched join keys."""
    rng = random.Random(seed)
    sales = _make_sales_rows(rng)
    families = ["BREAD", "CAFÉ, TEA", "BREAD", "UNKNOWN", None, ""]
    return {
        "daily_sales": sales,
        "holiday_events": _make_holiday_rows(rng),
        "oil_prices": [
            (
                date_at_offset(offset),
                rng.choice([None, NAN, *[round(rng.uniform(30, 60), 2)] * 8]),
            )
            for offset in range(210)
            if offset % 7 < 5 and offset // 7 != 7
        ],
        "item_catalog": [
            (
                item,
                families[item % 6],
                rng.choice([10, 20, 35, None]),
                rng.choice([0, 1, 2, None]),
            )
            for item in range(101, 115)
        ],
        "store_transactions": [
            (
                date_at_offset(offset),
                store,
                rng.choice([None, *[rng.randrange(900)] * 9]),
            )
            for store in (13, 2, 3, 5, 6)
            for offset in range(210)
            if rng.random() < 0.9
        ],
        "stores": [
            (13, CITIES[0], "North", "A", 1),
            (2, "North", "South", "B", 2),
            (3, None, None, None, None),
            (4, CITIES[2], "South", "A", 1),
            (5, CITIES[0], "North", "C", 3),
            (6, "Closed Town", "North", "C", 3),
        ],
        "city_weather": _make_weather_rows(rng),
        "sales_feed": _make_feed_rows(sales),
        "weather_pages": _make_page_rows(),
    }
