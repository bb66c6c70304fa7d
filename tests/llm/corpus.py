"""Small synthetic corpora and related test helpers."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "Ünï cödé   😀😀 漢字　かな \x00 end\n",
    "  spaces  before\n\n and \n after <|endoftext|> it's  ",
]
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "Kept",
        "size",
        "bucket",
        "rank",
        "block",
        "weight",
        "node",
        "group",
        "component",
    ),
    *(
        "count",
        "spans",
        "secrets",
        "tree",
        "score",
        "offset",
        "epoch",
        "n_words",
        "_route",
    ),
    *("personal_data", "lot", "turn", "content", "first", "payload", "a.b`c"),
)


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es ou ti".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ". ", ".\n"], [90, 7, 3], k=n_words - 1)
    return "".join(generate_word() + separator for separator in [*separators, "."])


def documents(spark: SparkSession, texts, ids=None, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``texts``. IDs are sequential from 0 by default."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return rows.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def by_id(rows: DataFrame) -> list:
    """Collect all rows sorted by ``doc_id``, nulls first."""
    return sorted(rows.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(rows: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return bool(re.search("Python|Pandas|Arrow", physical_plan(rows)))
