"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which makes
    per-word processing of long texts quadratic. Binding it to a lambda variable avoids this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan with an associative ``combine`` in log n stride-doubling passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        max_level = F.log2(F.size(items) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), items, scan_step)

    return let(values, scan)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [F.col(f"`{name}`") for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct is unpacked with a generator so that predicate pushdown does not duplicate the whole
    expression in downstream filters.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)
