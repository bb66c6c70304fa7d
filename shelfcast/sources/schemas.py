"""Schema definitions and validation for the source tables."""

from pyspark.sql import DataFrame

SCHEMAS = {
    "daily_sales": {
        "id": "bigint",
        "date": "date",
        "store_nbr": "bigint",
        "item_nbr": "bigint",
        "unit_sales": "double",
        "onpromotion": "boolean",
    },
    "holiday_events": {
        "date": "date",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "description": "string",
        "transferred": "boolean",
    },
    "oil_prices": {"date": "date", "dcoilwtico": "double"},
    "item_catalog": {
        "item_nbr": "bigint",
        "family": "string",
        "class": "int",
        "perishable": "int",
    },
    "store_transactions": {
        "date": "date",
        "store_nbr": "bigint",
        "transactions": "bigint",
    },
    "stores": {
        "store_nbr": "bigint",
        "city": "string",
        "state": "string",
        "type": "string",
        "cluster": "int",
    },
    "city_weather": {
        "city": "string",
        "date": "date",
        "phrase": "string",
        "max_temp": "double",
        "min_temp": "double",
        "precip_in": "double",
    },
    "sales_feed": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "weather_pages": {
        "page_id": "bigint",
        "city": "string",
        "year": "int",
        "month": "int",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
}

# For each declared type, the other input types that are accepted and cast to it.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp_ntz": ("timestamp",),
}


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


def require_columns(table_name: str, columns: list[str]) -> None:
    """Raise :class:`SourceError` if any declared column is missing from ``columns``."""
    missing = [name for name in SCHEMAS[table_name] if name not in columns]
    if missing:
        raise SourceError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {columns}"
        )


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the table's schema, then select and cast the declared columns.

    NaN is normalized to null so that downstream code only handles one kind of missing value.
    """
    require_columns(table_name, df.columns)
    dtypes = dict(df.dtypes)
    select_exprs = []
    for name, expected_type in SCHEMAS[table_name].items():
        if dtypes[name] not in (
            expected_type,
            "void",
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        ):
            raise SourceError(
                f"{table_name}.{name} is {dtypes[name]}, but must be {expected_type}"
            )
        expr = f"CAST(`{name}` AS {expected_type})"
        if expected_type == "double":
            expr = f"nanvl({expr}, NULL)"
        select_exprs.append(f"{expr} AS `{name}`")
    return df.selectExpr(*select_exprs)
