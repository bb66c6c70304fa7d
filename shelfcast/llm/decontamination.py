"""Detect benchmark contamination in a corpus with a prefix-filtered join of shingle sets.

1. A single pass keeps the document windows that satisfy the length bound (``benchmark_screen``).
   Passages shared by multiple documents are deduplicated.
2. Shingles present on both sides are ordered rarest first. A window is joined only on its prefix:
   the positions at which enough shingles remain to reach the overlap threshold.
3. Candidate pairs are verified on the shingle strings, so hash collisions cannot affect results.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
The corpus is never shuffled, and the benchmark may be of any size.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.benchmark_screen import OverlapConfig, ShinglePrefilter
from shelfcast.llm.expressions import let, text_or_empty
from shelfcast.llm.tables import broadcast_if_small, materialize_table
from shelfcast.operators.joins import join_lookup
from shelfcast.runtime import checkpoint

# A word is a sequence of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WINDOW_FIELDS = ["length", "text"]


def _runs(words: Column, size: Column) -> Column:
    """Return all n-grams of ``size`` words as space-separated strings."""

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(tokens) - size + 1)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(tokens, start, size))
        )

    return let(words, build_ngrams)


def _window_shingles(window_col: str, config: OverlapConfig) -> Column:
    """Return a window's shingles, each with an occurrence index to keep repeats distinct."""

    def number_occurrences(shingles: Column) -> Column:
        def append_occurrence(shingle: Column, i: Column) -> Column:
            n_earlier = i - F.size(F.array_remove(F.slice(shingles, 1, i), shingle))
            return F.concat_ws(":", shingle, n_earlier)

        return F.transform(shingles, append_occurrence)

    size = F.least("length", F.lit(config.shingle_words))
    return let(_runs(F.split(window_col, " "), size), number_occurrences)


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct ``item_window`` per ``item_id``, with its ``length``."""
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    items = items.withColumn(
        "length", F.least(F.size("words"), F.lit(config.window_words))
    )
    windows = F.explode(_runs(F.col("words"), F.col("length"))).alias("item_window")
    return items.where("length > 0").select("item_id", "length", windows).distinct()


def _meets_overlap_threshold(n_shared: Column, config: OverlapConfig) -> Column:
    n_shingles = F.greatest(F.col("length") - config.shingle_words, F.lit(0)) + 1
    return 100 * n_shared >= config.percent * n_shingles


def _explode_prefix_tokens(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Emit a row per window for each ``token`` that could be the rarest it shares with a match."""
    tokens = windows.select(
        "*", F.explode(_window_shingles("window", config)).alias("token")
    )
    tokens = tokens.withColumn("token", F.xxhash64("length", "token"))
    counts = tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("is_item").alias("m")
    )
    shared_tokens = counts.where("0 < m AND m < n").selectExpr(
        "token", "n AS frequency"
    )
    by_frequency_desc = Window.partitionBy(*windows.columns).orderBy(
        F.desc("frequency"), "token"
    )
    return (
        join_lookup(tokens, shared_tokens, ["token"], "inner")
        .withColumn("rest", F.row_number().over(by_frequency_desc))
        .where(_meets_overlap_threshold(F.col("rest"), config))
        .select(*windows.columns, "token")
    )


def containment_join(
    candidates: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Pair each ``window`` in ``candidates`` with every ``item_window`` it contains.

    Both inputs hold distinct windows as (length, text) rows.
    """
    sides = (
        side.toDF("length", "window").withColumn("is_item", F.lit(is_item))
        for side, is_item in ((candidates, False), (items, True))
    )
    prefixes = checkpoint(_explode_prefix_tokens(DataFrame.union(*sides), config))
    item_prefixes = prefixes.where("is_item").selectExpr(
        "length", "token", "window AS item_window"
    )
    joined = join_lookup(
        prefixes.where("NOT is_item"), item_prefixes, ["length", "token"], "inner"
    )
    shared = F.array_intersect(
        _window_shingles("window", config), _window_shingles("item_window", config)
    )
    pairs = (
        joined.where(_meets_overlap_threshold(F.size(shared), config))
        .select("window", "item_window")
        .distinct()
    )
    return pairs.where("window = item_window") if config.verbatim else pairs


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("content")


def _positions_to_spans(numbers: Column) -> Column:
    """Collapse sorted, distinct positions into spans with a ``start`` and an exclusive ``end``."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers, lambda n, i: ~F.get(numbers, i + step).eqNullSafe(n + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the prefilter output and the matches for each contaminated ``content`` hash."""
    items = checkpoint(_build_item_windows(benchmark, config))
    item_windows = items.selectExpr("length", "item_window AS text").distinct()
    prefilter = ShinglePrefilter.sized_for(item_windows, config)
    texts = docs.select("doc_id", _content_hash(), text_or_empty().alias("text"))
    prefiltered = materialize_table(prefilter.scan(texts, item_windows), "screened")

    passages = prefiltered.select("content", F.inline("stretches"))
    windows = F.posexplode(_runs(F.split("text", " "), F.col("length"))).alias(
        "at", "window"
    )
    windows = checkpoint(passages.select(*_WINDOW_FIELDS).distinct()).select(
        "*", windows
    )
    candidates = windows.select("length", "window").distinct()
    window_matches = containment_join(candidates, item_windows, config).join(
        items, "item_window"
    )
    passage_matches = (
        join_lookup(windows, window_matches, ["length", "window"], "inner")
        .groupBy(*_WINDOW_FIELDS)
        .agg(
            F.collect_set("at").alias("ats"), F.collect_set("item_id").alias("item_ids")
        )
    )
    hit_sql = (
        "flatten(transform(ats, at -> sequence(start + at, start + at + length - 1)))"
    )
    merge_template = "sort_array(array_distinct(flatten(collect_set({0})))) AS {0}"
    matches = (
        join_lookup(passages.distinct(), passage_matches, _WINDOW_FIELDS, "inner")
        .withColumn("hit", F.array_distinct(F.expr(hit_sql)))
        .groupBy("content")
        .agg(*(F.expr(merge_template.format(name)) for name in ("hit", "item_ids")))
    )
    return prefiltered, matches


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word is a hit if it falls in any
    contaminated window. Spans are zero-based, end-exclusive word offsets. Matching ignores ASCII
    case and ASCII punctuation.

    Texts and items that are null or have no words match nothing, and an empty benchmark produces no
    hits. Texts are never truncated. Each input row produces one output row, regardless of its ID.
    Item IDs are deduplicated, and items with a null ID produce hits but are not listed. Other
    columns are ignored, and empty input returns no rows.
    """
    prefiltered, matches = _scan(docs, benchmark, config)
    rows = prefiltered.selectExpr(
        "doc_id", "n_words", "content", "size(stretches) > 0 AS suspect"
    )
    annotated = join_lookup(rows.where("suspect"), matches, ["content"])
    annotated = annotated.unionByName(
        rows.where("NOT suspect"), allowMissingColumns=True
    )
    hit_positions = F.coalesce("hit", F.array())
    return annotated.select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        let(hit_positions, _positions_to_spans).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving the input columns."""
    _, matches = _scan(docs, benchmark, config)
    contaminated_hashes = broadcast_if_small(checkpoint(matches.select("content")))
    rows = docs.select(F.struct("*").alias("row"), _content_hash())
    return join_lookup(rows, contaminated_hashes, ["content"], "left_anti").select(
        "row.*"
    )
