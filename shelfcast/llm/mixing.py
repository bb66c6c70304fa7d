"""Temperature-based source mixing, implemented with DataFrame operations only.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 keeps the natural distribution and 0 weights all sources equally. Each source is hash-partitioned
into blocks of bounded size, so even a source holding a third of the corpus is distributed across
all tasks. Its token budget is filled with full epochs over its blocks, followed by a prefix of a
random permutation of them.

The sampling plan is computed from token counts alone and has one row per source, so the texts are
filtered without being shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.expressions import WORD_PATTERN, text_or_empty
from shelfcast.llm.tables import broadcast_if_small, materialize_table
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import in_blocks, with_rank, with_running_totals
from shelfcast.runtime import checkpoint

BLOCK_DOCS = 64
BISECTIONS_PER_PASS = 6
BISECTION_PASSES = 5
MIX_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "position")


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the mix. The exponent is lowered from 1 until either bound is reached.

    - ``entropy``: target entropy of the weights, as a fraction of the maximum. 1 makes them uniform.
    - ``max_epochs``: maximum number of passes over a source. Takes precedence over ``entropy``.
    - ``budget``: total tokens in the mix, as a multiple of the corpus token count.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The entropy must be 0 to 1, and the budget within the epoch limit"
            )


def _bisect_exponent(shares: DataFrame, n_sources: int, target: MixTarget) -> float:
    """Find the exponent that meets ``target`` by bisection.

    This works because entropy and repetition both decrease as the exponent increases. Each
    aggregation evaluates every midpoint that the next few bisection steps could need.
    """
    share = F.col("share")
    exponent = F.col("exponent")
    raw_weight = F.pow(share, exponent)
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = target.budget * F.max(raw_weight / share) / F.sum(raw_weight)
    too_flat = (entropy >= target.entropy * math.log(n_sources)) | (
        epochs > target.max_epochs
    )

    low, width = 0.0, 1.0
    for _ in range(BISECTION_PASSES):
        width /= 2**BISECTIONS_PER_PASS
        steps = F.explode(
            F.sequence(F.lit(1), F.lit(2**BISECTIONS_PER_PASS - 1))
        ).alias("step")
        candidates = shares.select(share, steps).withColumn(
            "exponent", low + F.col("step") * width
        )
        results = candidates.groupBy(exponent).agg(too_flat.alias("too_flat")).collect()
        low = max((row.exponent for row in results if row.too_flat), default=low)
    return low + width


def compute_source_budgets(
    sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute ``share``, ``weight`` and token ``budget`` for each ``source`` from its ``tokens``.

    The selected ``exponent`` is also returned as a column. Sources with no tokens are dropped.
    """
    sizes = checkpoint(sizes.select("source", "tokens").where("tokens > 0"))
    n_sources, total_tokens = sizes.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(1))
    ).first()
    shares = sizes.withColumn("share", F.col("tokens") / total_tokens)
    exponent = _bisect_exponent(shares, n_sources, target) if n_sources > 1 else 1.0
    raw_weight = F.pow("share", exponent)
    weight = raw_weight / F.lit(shares.agg(F.sum(raw_weight)).first()[0])
    budget = F.round(weight * target.budget * total_tokens).cast("long")
    return shares.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _permuted_position(seed: int) -> Column:
    """Build a document's sort key within its source: permuted block order, then order in the block."""
    block = F.pmod("lot", "n_blocks").alias("block")
    block_hash = F.xxhash64("source", block, F.lit(seed)).alias("draw")
    return F.struct(block_hash, block, "lot", "n_tokens")


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, target: MixTarget, seed: int, block_docs: int
) -> DataFrame:
    """Compute each source's budget in epochs and the sort key (``cut``) where its last epoch ends.

    Running totals over the permuted blocks locate the block that exhausts the budget, and only that
    block is scanned by document. ``n_tied`` is the number of rows at the cutoff that still fit.
    """
    block_counts = doc_sizes.groupBy("source").agg(
        F.ceil(F.count("*") / block_docs).alias("n_blocks")
    )
    positions = join_lookup(
        doc_sizes, broadcast_if_small(checkpoint(block_counts)), ["source"], "inner"
    )
    positions = positions.select(
        "source", "n_blocks", _permuted_position(seed).alias("cut")
    ).select("*", "cut.*")
    size = F.sum("n_tokens").alias("size")
    blocks = checkpoint(positions.groupBy("source", "draw", "block").agg(size))
    budgets = compute_source_budgets(
        blocks.groupBy("source").agg(F.sum("size").alias("tokens")), target
    )

    def find_cutoff_rows(running_totals: DataFrame) -> DataFrame:
        remaining = running_totals.withColumn(
            "allowance", F.expr("allowance - (reached - size)")
        )
        return remaining.where("0 <= allowance AND allowance < size").drop(
            "reached", "size"
        )

    order = [F.col("draw"), F.col("block")]
    permuted = in_blocks(blocks, order, ["source"])
    permuted = with_running_totals(
        permuted, order, {"reached": F.col("size")}, ["source"]
    )
    budgets = budgets.withColumn("allowance", F.expr("budget % tokens"))
    cutoff_blocks = checkpoint(
        find_cutoff_rows(join_lookup(permuted, budgets, ["source"], "inner"))
    )
    cutoff_blocks = broadcast_if_small(cutoff_blocks)
    cutoff_candidates = (
        join_lookup(positions, cutoff_blocks, ["source", "block"], "left_semi")
        .groupBy("source", "n_blocks", "cut")
        .agg(size)
        .withColumn(
            "reached", F.sum("size").over(Window.partitionBy("source").orderBy("cut"))
        )
    )
    return find_cutoff_rows(cutoff_candidates.join(cutoff_blocks, "source")).selectExpr(
        *("source", "n_blocks", "cut", "exponent", "weight"),
        "budget / tokens AS epochs",
        "budget DIV tokens AS whole_epochs",
        "budget % tokens > 0 AS has_part_epoch",
        "allowance DIV nullif(cut.n_tokens, 0) AS n_tied",
    )


def _with_last_epoch(keyed_docs: DataFrame, cutoffs: DataFrame, seed: int) -> DataFrame:
    """Add each row's source plan, sort key (``turn``) and partial-epoch flag (``once_more``).

    Only rows with the same id and token count share a sort key. If the cutoff falls among such
    duplicates, they are ranked across multiple tasks because their number is unbounded.
    """
    rows = join_lookup(keyed_docs, broadcast_if_small(cutoffs), ["source"], "inner")
    rows = rows.withColumn("turn", _permuted_position(seed))
    rows = rows.withColumn("once_more", F.expr("has_part_epoch AND turn < cut"))
    if cutoffs.where("n_tied > 0").isEmpty():
        return rows
    tied = rows.where("turn = cut").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    order = [F.xxhash64(F.col("row").cast("string")), F.col("serial")]
    tied = with_rank(checkpoint(tied), order, "rank", ["source"])
    tied = tied.withColumn("once_more", F.expr("rank <= n_tied"))
    return rows.where("turn != cut").union(tied.select(rows.columns))


def _sample_documents(
    docs: DataFrame,
    target: MixTarget,
    tokens: Column | None,
    seed: int,
    block_docs: int,
) -> DataFrame:
    """Return one row per sampled copy, with the ``MIX_COLUMNS`` and the document in a ``row`` struct."""
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    keyed_docs = docs.select(
        # Wrap the join key in a struct to make joins null-safe.
        F.struct("source").alias("source"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        F.xxhash64("doc_id", F.lit(seed)).alias("lot"),
        F.struct("*").alias("row"),
    )
    cutoffs = checkpoint(
        _compute_epoch_cutoffs(
            materialize_table(keyed_docs.drop("row"), "lots"), target, seed, block_docs
        )
    )
    epoch, epochs = F.col("epoch"), F.col("epochs")
    epoch_offset = (
        F.pmod(F.xxhash64("source", "turn.block", epoch, F.lit(seed)), F.lit(2**48))
        / 2**48
    )
    return (
        _with_last_epoch(keyed_docs, cutoffs, seed)
        .withColumn("copies", F.expr("whole_epochs + int(once_more)"))
        .where("copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn(
            "position",
            (epoch + epoch_offset * F.least(epochs - epoch, F.lit(1))) / epochs,
        )
        .select("row", *MIX_COLUMNS)
    )


def build_mix_schedule(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, with the ``MIX_COLUMNS`` added.

    ``tokens`` is a row's token count and defaults to its word count. A source never exceeds its
    budget, and falls short by less than one document because texts are never truncated. ``epoch``
    numbers a row's copies from 0. Sorting by ``position`` (0 to 1) interleaves the sources evenly
    and reorders the blocks in each epoch. Sampling depends on ``seed`` but not on partitioning.

    A null source is treated as a separate source. A null text or token count means zero tokens, and
    a source with no tokens has no weight and is not sampled. Duplicate rows and rows with null ids
    are treated as ordinary documents, and sources of equal size get equal weights. Empty input
    returns no rows. Existing columns with the same names as the added ones are replaced.
    """
    sampled = _sample_documents(docs, target, tokens, seed, block_docs)
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in MIX_COLUMNS
    ]
    return sampled.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns), *MIX_COLUMNS
    )


def mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``build_mix_schedule`` samples, with only their original columns."""
    return _sample_documents(docs, target, tokens, seed, BLOCK_DOCS).select("row.*")
