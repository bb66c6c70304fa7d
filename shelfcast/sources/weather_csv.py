"""Daily weather stored as CSV files with headers, partitioned by city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.files import HadoopPath
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.csv_files import csv_reader, write_csv
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.stored import StoredTable

# Maps column names to their CSV headers in the weather exchange format.
CSV_HEADERS = {
    "date": "Datum",
    "phrase": "Opis",
    "max_temp": "MaxTemp",
    "min_temp": "MinTemp",
    "precip_in": "Padavine (in)",
}
# The leading underscore makes Spark skip this directory when scanning the CSV files.
_COMPLETED_CITIES_PATH = "_finished/cities"


class WeatherCsvTable(StoredTable):
    """A versioned table of daily weather backed by CSV files.

    City names are URL-encoded in partition paths so that they are safe on any file system.
    ``one_file_per_city`` keeps even a large city in one file and is meant for bounded date ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        one_file_per_city: bool = False,
        made_from: str | None = None,
    ):
        super().__init__(spark, path, made_from=made_from)
        self._one_file_per_city = one_file_per_city

    def read_city(self, city: str | None) -> DataFrame:
        """Read one city's rows. Partition pruning skips the files of other cities."""
        return self.read().where(F.col("city") == city)

    def finished_cities(self) -> DataFrame:
        """Return each ``city`` written by :meth:`put_cities` with its ``stamp`` and ``version``."""
        paths = [f"{folder}/{_COMPLETED_CITIES_PATH}" for folder in self.folders()[-1:]]
        paths = [path for path in paths if HadoopPath(self.spark, path).exists()]
        return self.spark.read.schema(
            "city string, stamp long, version string"
        ).parquet(*paths)

    def put_cities(
        self, weather: DataFrame, updated_cities: DataFrame, wanted: DataFrame
    ) -> None:
        """Replace the data for ``updated_cities`` with ``weather`` in a single write.

        Each updated city must have a ``stamp``. Other completed cities are retained if they are in
        ``wanted``. The data files and the new completed-cities table are committed atomically.
        """
        folder = self._new_folder()
        self._write(weather, folder)
        retained = self.finished_cities().join(wanted, "city", "left_semi")
        version = F.lit(folder.removeprefix("version=")).alias("version")
        completed = retained.join(updated_cities, "city", "left_anti").unionByName(
            updated_cities.select("city", "stamp", version)
        )
        completed.write.parquet(f"{self.path}/{folder}/{_COMPLETED_CITIES_PATH}")
        referenced = {
            f"version={row.version}"
            for row in completed.select("version").distinct().collect()
        }
        self._commit(weather.schema, {"all": [*sorted(referenced - {folder}), folder]})

    def _new_folder(self) -> str:
        # Hive-style partition names allow all version directories to be read in a single scan.
        return f"version={super()._new_folder()}"

    def _write(self, rows: DataFrame, folder: str) -> dict[str, list[str]]:
        rows = rows.select(F.url_encode("city").alias("place"), *CSV_HEADERS)
        rows = rows.hint(
            "repartition" if self._one_file_per_city else "rebalance", "place"
        )
        sorted_df = rows.sortWithinPartitions("place", "date").withColumnsRenamed(
            CSV_HEADERS
        )
        write_csv(sorted_df, f"{self.path}/{folder}", partition_by=["place"])
        return {"all": [folder]}

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        dtypes = {
            header: SCHEMAS["city_weather"][name]
            for name, header in CSV_HEADERS.items()
        }
        reader = csv_reader(
            self.spark, {**dtypes, "version": "string", "place": "string"}
        )
        df = reader.option("basePath", self.path).csv(list(folders))
        df = df.withColumn("city", F.url_decode(F.coalesce("place", F.lit(""))))
        if (
            len(folders) > 1
            and HadoopPath(
                self.spark, f"{folders[-1]}/{_COMPLETED_CITIES_PATH}"
            ).exists()
        ):
            df = join_lookup(
                df, self.finished_cities(), ["city", "version"], "left_semi"
            )
        renamed_columns = (
            F.col(f"`{header}`").alias(name) for name, header in CSV_HEADERS.items()
        )
        return df.select("city", *renamed_columns)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read daily weather from a :class:`WeatherCsvTable` or a single CSV file.

    A single file has no ``city`` column, and its non-numeric readings (``--``, ``T``) become null.
    """
    if not HadoopPath(spark, path).is_file():
        return WeatherCsvTable(spark, path).read()
    dtypes = dict.fromkeys(CSV_HEADERS.values(), "string") | {
        CSV_HEADERS["date"]: "date"
    }
    df = csv_reader(spark, dtypes).csv(path).toDF(*CSV_HEADERS)
    numeric_columns = [
        name for name in CSV_HEADERS if SCHEMAS["city_weather"][name] == "double"
    ]
    return df.withColumns(
        {c: F.expr(f"nanvl(try_cast({c} AS double), NULL)") for c in numeric_columns}
    )
