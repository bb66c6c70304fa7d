"""UTF-8 CSV with a header: dates as yyyy-MM-dd, booleans as True/False, nulls as empty fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.schemas import SCHEMAS, require_columns

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new directory. Strings are preserved, but empty strings become null."""
    columns = [
        (
            F.initcap(df[name].cast("string")).alias(name)
            if dtype == "boolean"
            else df[name]
        )
        for name, dtype in df.dtypes
    ]
    writer = df.select(*columns).write.options(**_CSV_OPTIONS, emptyValue="")
    writer.partitionBy(*partition_by).csv(path)


def csv_reader(spark: SparkSession, dtypes: Mapping[str, str]) -> DataFrameReader:
    """Return a CSV reader that fails if a file's header or values do not match ``dtypes``.

    Only strings can contain line breaks, so ``multiLine`` is disabled when there are no string
    columns. This keeps those files, including sales, splittable across tasks.
    """
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine="string" in dtypes.values(),
    )


def read_csv_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a source table with its declared types. Columns are matched by name, in any order."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    require_columns(table_name, header)
    dtypes = {name: SCHEMAS[table_name].get(name, "string") for name in header}
    return csv_reader(spark, dtypes).csv(path)
