"""Jobs that compute store embeddings from item sales, for models shared across stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ITEM, LABEL, SERIES_KEY, STORE, STORE_WEEK_KEY, WEEK
from shelfcast.functions.calendar import week_start
from shelfcast.models.embedding import compute_svd_embeddings
from shelfcast.models.nearest import EUCLIDEAN, Vote
from shelfcast.models.neighbours import SLAB_ROWS, NeighbourSearch
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.splits import LONG_HOLDOUT, train_weeks
from shelfcast.operators.store_weeks import TRADING_WEEKS, trading_weeks
from shelfcast.runtime import checkpoint, output_folder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Source, Tables

EMBEDDING_LENGTH = 8


def _count_weeks_with_sales(sales: DataFrame) -> DataFrame:
    """Count training weeks with sales rows per store and item, out of the store's ``n_weeks``."""
    week_columns = {
        "week_no": TRADING_WEEKS.position(),
        "n_weeks": TRADING_WEEKS.length(),
    }
    weeks = trading_weeks(sales).withColumns(week_columns)
    weeks = weeks.withColumn("n_weeks", train_weeks(LONG_HOLDOUT).cast("long"))
    item_weeks = sales.select(*SERIES_KEY, week_start()).distinct()
    train = join_lookup(
        item_weeks, weeks.where("week_no < n_weeks"), STORE_WEEK_KEY, "inner"
    )
    return train.groupBy(*SERIES_KEY, "n_weeks").count()


def nearest_stores(
    embeddings: DataFrame, length: int, slab_rows: int = SLAB_ROWS
) -> DataFrame:
    """Find each store's ``nearest_store`` by Euclidean distance; ties go to the lower store number.

    Stores are indexed as items of a single dummy store, which allows an exact nearest neighbour
    search without a cross join.
    """
    dummy_keys = (f"0L AS {STORE}", f"{STORE} AS {ITEM}", f"date'2000-01-03' AS {WEEK}")
    points = checkpoint(
        embeddings.selectExpr(*dummy_keys, f"0 AS {LABEL}", "embedding AS vector")
    )
    # Request two neighbours because one of them may be the store itself.
    search = NeighbourSearch(length, EUCLIDEAN, [Vote(2, False)], slab_rows)
    neighbours = search.neighbours(search.index(points), points)
    nearest_store = F.get(F.array_remove(f"neighbours.{ITEM}", F.col(ITEM)), 0)
    return neighbours.select(
        F.col(ITEM).alias(STORE), nearest_store.alias("nearest_store")
    )


def store_embeddings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    length: int = EMBEDDING_LENGTH,
) -> DataFrame:
    """Compute a truncated SVD embedding of each store's sales and find its most similar store.

    Each store is represented by an L2-normalised vector counting the training weeks with sales rows
    for each item. ``embedding`` is its projection onto the top ``length`` chain-wide singular
    vectors, and ``kept_share`` is the fraction of squared norm retained. Test weeks and stores
    without training weeks are excluded. The result is written to ``store_embeddings``.
    """
    counts = checkpoint(_count_weeks_with_sales(Tables.of(spark, source).sales))
    store_stats = counts.groupBy(STORE, "n_weeks").agg(
        F.count("*").alias("n_items"), F.expr("sqrt(sum(count * count)) AS norm")
    )
    entries = join_lookup(
        counts, store_stats.select(STORE, "norm"), [STORE]
    ).selectExpr(f"{STORE} AS `row`", f"{ITEM} AS `column`", "count / norm AS value")
    vectors = compute_svd_embeddings(checkpoint(entries), length).withColumnRenamed(
        "row", STORE
    )
    vectors = checkpoint(store_stats.drop("norm").join(vectors, STORE))
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    result = vectors.withColumn("kept_share", squared_norm).join(
        nearest_stores(vectors, length), STORE
    )
    folder = output_folder(spark, output, "store_embeddings")
    return StoredTable(spark, f"{folder}/store_embeddings").replace(result)
