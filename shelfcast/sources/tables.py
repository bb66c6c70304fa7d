"""Readers for the source tables of a retail chain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import STORE
from shelfcast.files import HadoopPath
from shelfcast.runtime import run_concurrently
from shelfcast.sources.csv_files import read_csv_table
from shelfcast.sources.schemas import SCHEMAS, SourceError, enforce_schema
from shelfcast.sources.stored import compute_fingerprint
from shelfcast.sources.weather_csv import read_weather_csv

HOME_COUNTRY = "Tavorenia"
FILE_FORMATS = ("parquet", "csv")


@dataclass
class Tables:
    """Source table locations and read options. Each table's schema is validated on first access.

    Attributes:
        folder: base directory with a ``<table>.<file_format>`` file or directory for each table.
        file_format: ``parquet`` or ``csv``.
        only_stores: filters every table that has a store number; empty means all stores.
        country: the locale name used for national holidays.
        paths: per-table path overrides.
        weather_csv: exported weather files, or one file for all cities, to use as ``city_weather``.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    only_stores: Sequence[int] = ()
    country: str = HOME_COUNTRY
    paths: Mapping[str, str] = field(default_factory=dict)
    weather_csv: str | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {self.file_format!r}"
            )

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Create an instance from a directory of Parquet tables, or return an existing one."""
        return source if isinstance(source, Tables) else cls(spark, str(source))

    def open(self, *property_names: str) -> None:
        """Open and validate the named table properties concurrently instead of on first access."""
        run_concurrently(
            self.spark, [partial(getattr, self, name) for name in property_names]
        )

    def with_sales(self, sales: DataFrame) -> Tables:
        """Return a copy that uses ``sales`` in place of ``daily_sales``."""
        tables = copy(self)
        tables.sales = self._prepare(sales, "daily_sales")
        return tables

    def stamp(self, *table_names: str) -> str:
        """Return a fingerprint of the read options and the tables' file paths, sizes and mtimes."""
        path_overrides = {"city_weather": self.weather_csv}
        paths = [
            path_overrides.get(name) or self._locate(name).path for name in table_names
        ]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        metadata_hash = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        return compute_fingerprint(
            paths, metadata_hash, sorted(self.only_stores), self.country
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a table with exactly its declared columns and types."""
        path = self._locate(table_name).path
        if self.file_format == "csv":
            return self._prepare(
                read_csv_table(self.spark, path, table_name), table_name
            )
        return self._prepare(self.spark.read.parquet(path), table_name)

    def stream(self, table_name: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a file stream, first validating the schema of existing files."""
        if self.file_format != "parquet":
            raise SourceError("Only Parquet tables can be read as a stream")
        location = self._locate(table_name)
        path = location.path
        if location.names():
            self.read(table_name)
        if location.is_file():
            # File streams require a directory or a glob, so convert a single file's path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in SCHEMAS[table_name].items()
        )
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return self._prepare(reader.parquet(path), table_name)

    def _locate(self, table_name: str) -> HadoopPath:
        path = self.paths.get(
            table_name, f"{self.folder}/{table_name}.{self.file_format}"
        )
        location = HadoopPath(self.spark, path)
        if not location.exists():
            raise SourceError(
                f"The {table_name} table is missing: nothing lies at {path}"
            )
        return location

    def _prepare(self, df: DataFrame, table_name: str) -> DataFrame:
        df = enforce_schema(df, table_name)
        if self.only_stores and STORE in df.columns:
            return df.where(F.col(STORE).isin(*self.only_stores))
        return df

    @cached_property
    def sales(self) -> DataFrame:
        """Daily sales by store and item. Rows with the same ``id`` are duplicates."""
        return self.read("daily_sales")

    @cached_property
    def holidays(self) -> DataFrame:
        """Holidays and events. A date may have several rows."""
        return self.read("holiday_events")

    @cached_property
    def oil(self) -> DataFrame:
        """Oil prices, at most one row per date."""
        return self.read("oil_prices")

    @cached_property
    def items(self) -> DataFrame:
        """The item catalog, one row per item."""
        return self.read("item_catalog")

    @cached_property
    def transactions(self) -> DataFrame:
        """Transaction counts, at most one row per store and date."""
        return self.read("store_transactions")

    @cached_property
    def stores(self) -> DataFrame:
        """Each store's city and state."""
        return self.read("stores").select(STORE, "city", "state")

    @cached_property
    def weather(self) -> DataFrame:
        """Daily weather by city. A date may have several rows."""
        if self.weather_csv:
            return read_weather_csv(self.spark, self.weather_csv)
        return self.read("city_weather")

    @cached_property
    def feed(self) -> DataFrame:
        """Raw lines of the sales files that stores send."""
        return self.read("sales_feed")

    @cached_property
    def pages(self) -> DataFrame:
        """Scraped weather pages, each covering one city and month."""
        return self.read("weather_pages")


Source = str | Tables
