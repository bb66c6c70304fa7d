"""Detect and redact personal data (PII) using known formats and gradient-boosted trees.

The trees are trained with MLlib to classify candidate spans, then compiled into a column
expression. Detection therefore uses only built-in functions, with no shuffle or UDF.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from statistics import median_low
from uuid import uuid4

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.files import HadoopPath
from shelfcast.llm.expressions import array_scan, let, text_or_empty, with_struct_fields
from shelfcast.llm.personal_candidates import (
    BASE_KINDS,
    CONTEXT_CHARS,
    LEARNED_KINDS,
    extract_all_candidates,
    features,
)
from shelfcast.llm.spans import redact_spans
from shelfcast.runtime import ROWS_PER_TASK, checkpoint

KINDS = (*BASE_KINDS, *LEARNED_KINDS)
SCORE_STEPS = 100

# A leaf value, or a split (feature index, threshold, left, right). Values <= threshold go left.
type Tree = float | tuple[int, float, Tree, Tree]


def _parse_tree(lines: Iterator[str], weight: float) -> Tree:
    """Parse one tree from MLlib's debug string lines, scaling leaf values by ``weight``."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return weight * float(line.partition("Predict:")[2])
    left = _parse_tree(lines, weight)
    next(lines)
    return int(split[1]), float(split[2]), left, _parse_tree(lines, weight)


def extract_trees(gbt_model: GBTClassificationModel) -> tuple[Tree, ...]:
    """Extract the trees from an MLlib model, scaling leaf values by the tree weights."""
    tree_strings = re.split(r"Tree \d+ \(weight.*\n", gbt_model.toDebugString)[1:]
    return tuple(
        _parse_tree(iter(tree.splitlines()), weight)
        for tree, weight in zip(tree_strings, gbt_model.treeWeights, strict=True)
    )


def _tree_to_sql(tree: Tree, features_sql: str) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    feature, threshold, left, right = tree
    left = _tree_to_sql(left, features_sql)
    right = _tree_to_sql(right, features_sql)
    return f"CASE WHEN {features_sql}[{feature}] <= {threshold!r}D THEN {left} ELSE {right} END"


@dataclass(frozen=True)
class PersonalDataModel:
    """Gradient-boosted trees with a score threshold per kind.

    Learned kinds without a threshold are never accepted.
    """

    trees: tuple[Tree, ...]
    thresholds: dict[str, float]
    context_chars: int = CONTEXT_CHARS

    def score_sql(self, features_sql: str) -> str:
        """Build SQL for the probability that a candidate with these features is personal data."""
        margin = " + ".join(
            ["0D", *(_tree_to_sql(tree, features_sql) for tree in self.trees)]
        )
        return f"1 / (1 + exp(-2 * ({margin})))"

    def proposals(self, text: Column) -> Column:
        """Return the candidate spans in a non-null text, with features ``x`` for learned kinds."""

        def featurize(candidate: Column) -> Column:
            span_fields = (
                candidate[name].alias(name) for name in ("kind", "start", "end")
            )
            is_learned_kind = candidate.kind.isin(*LEARNED_KINDS)
            return F.struct(
                *span_fields, F.when(is_learned_kind, features(candidate)).alias("x")
            )

        return F.transform(extract_all_candidates(text, self.context_chars), featurize)

    def spans(self, proposals_col: str) -> Column:
        """Score and filter proposals, returning ``kind``, ``start``, ``end`` and ``score``.

        Spans are sorted by start, then in ``KINDS`` order. Valid base format matches score 1 and
        are always kept. Other accepted candidates are dropped if another span contains them.
        """
        min_scores = dict.fromkeys(BASE_KINDS, 0.0) | self.thresholds
        threshold_map = F.create_map(
            *(F.lit(item) for pair in min_scores.items() for item in pair)
        )

        def sort_spans(spans: Column, longest_first: bool) -> Column:
            def with_sort_key(span: Column) -> Column:
                rank = F.array_position(F.lit(list(KINDS)), span.kind)
                keys = (
                    [span.start, -span.end, rank]
                    if longest_first
                    else [span.start, rank]
                )
                return F.struct(F.array(*keys).alias("key"), span.alias("span"))

            return F.sort_array(F.transform(spans, with_sort_key))["span"]

        def drop_nested_spans(spans: Column) -> Column:
            def should_keep(span: Column, prev_max_end: Column) -> Column:
                return span.kind.isin(*BASE_KINDS) | (
                    span.end > F.coalesce(prev_max_end, F.lit(0))
                )

            running_max_end = array_scan(spans["end"], F.greatest)
            return let(
                running_max_end,
                lambda ends: F.filter(
                    spans, lambda s, i: should_keep(s, F.get(ends, i - 1))
                ),
            )

        score = f"CASE WHEN p.x IS NULL THEN 1D ELSE {self.score_sql('p.x')} END"
        fields = f"'kind', p.kind, 'start', p.start, 'end', p.end, 'score', {score}"
        scored = F.expr(f"transform({proposals_col}, p -> named_struct({fields}))")
        accepted = F.filter(scored, lambda span: span.score >= threshold_map[span.kind])
        return sort_spans(let(sort_spans(accepted, True), drop_nested_spans), False)


def _label_candidates(examples: DataFrame, context_chars: int) -> DataFrame:
    """Label a candidate positive if a ground-truth span of its kind covers at least half of it."""
    candidate = F.col("found")

    def matches_candidate(span: Column) -> Column:
        overlap = F.least(span.end, candidate.end) - F.greatest(
            span.start, candidate.start
        )
        return (span.kind == candidate.kind) & (
            2 * overlap >= candidate.end - candidate.start
        )

    texts = examples.select(text_or_empty().alias("text"), "spans")
    candidates = texts.withColumn(
        "found", F.explode(extract_all_candidates(F.col("text"), context_chars))
    )
    return candidates.where(candidate.kind.isin(*LEARNED_KINDS)).select(
        candidate.kind.alias("kind"),
        features(candidate).alias("values"),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("int")
        .alias("label"),
        F.xxhash64("text").alias("lot"),
    )


def _calibrate_thresholds(
    scored: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the median of the minimum-cost thresholds for each kind with a positive example."""
    score_bin = F.least(
        F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)
    ).alias("step")
    histogram = (
        scored.groupBy("kind", "label", score_bin)
        .agg(F.count("*").alias("n"))
        .collect()
    )
    thresholds = {}
    for kind in sorted({row.kind for row in histogram if row.label}):
        rows = [row for row in histogram if row.kind == kind]
        costs = {
            cutoff: false_negative_cost
            * sum(row.n for row in rows if row.label and row.step < cutoff)
            + sum(row.n for row in rows if not row.label and row.step >= cutoff)
            for cutoff in range(1, SCORE_STEPS)
        }
        min_cost = min(costs.values())
        thresholds[kind] = (
            median_low(cutoff for cutoff in costs if costs[cutoff] == min_cost)
            / SCORE_STEPS
        )
    return thresholds


def fit_personal_data_model(
    examples: DataFrame,
    false_negative_cost: float = 2,
    n_trees: int = 20,
    max_depth: int = 5,
    context_chars: int = CONTEXT_CHARS,
    seed: int = 0,
) -> PersonalDataModel:
    """Train on ``text`` and ground-truth ``spans``, e.g. from ``generate_synthetic_examples``.

    About 75% of the texts train the trees. The rest are held out to calibrate per-kind thresholds,
    with each false negative weighted as ``false_negative_cost`` false positives. Null ``spans`` are
    treated as empty. If the examples contain no candidates, the model detects only base formats.
    """
    labelled = checkpoint(_label_candidates(examples, context_chars))
    is_held_out = F.pmod("lot", F.lit(4)) == 0
    train = labelled.where(~is_held_out)
    if not (n_rows := train.count()):
        return PersonalDataModel((), {})
    # MLlib sampling depends on partitioning and row order, so fix both for reproducible training.
    n_partitions = n_rows // ROWS_PER_TASK + 1
    train = train.repartition(n_partitions, "lot").sortWithinPartitions(
        "values", "label"
    )
    train_vectors = checkpoint(
        train.select(array_to_vector("values").alias("features"), "label")
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, seed=seed
    )
    gbt_model = classifier.setMinInstancesPerNode(5).fit(
        train_vectors.coalesce(n_partitions)
    )
    calibration = labelled.where(is_held_out).withColumn(
        "features", array_to_vector("values")
    )
    scored = gbt_model.transform(calibration).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return PersonalDataModel(
        extract_trees(gbt_model),
        _calibrate_thresholds(scored, false_negative_cost),
        context_chars,
    )


def save_personal_data_model(
    spark: SparkSession, model: PersonalDataModel, path: str
) -> None:
    """Write a model as a new JSON file, so that later batches are redacted by the same rules."""
    HadoopPath(spark, path).publish_text(json.dumps(asdict(model)))


def load_personal_data_model(spark: SparkSession, path: str) -> PersonalDataModel:
    """Load a model written by ``save_personal_data_model``."""

    def deserialize_tree(node: list | float) -> Tree:
        return tuple(map(deserialize_tree, node)) if isinstance(node, list) else node

    model_dict = json.loads(HadoopPath(spark, path).read_text())
    return PersonalDataModel(
        **model_dict | {"trees": tuple(map(deserialize_tree, model_dict["trees"]))}
    )


def _with_spans(
    docs: DataFrame, model: PersonalDataModel, output_col: str
) -> DataFrame:
    with_proposals = with_struct_fields(
        docs, F.struct(let(text_or_empty(), model.proposals).alias(output_col))
    )
    return with_struct_fields(
        with_proposals, F.struct(model.spans(output_col).alias(output_col))
    )


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add a ``personal_data`` column with the spans the model detects in each text.

    A null or empty text has no spans. Texts of any length are scanned in full, score thresholds
    are inclusive, duplicate rows are preserved, and empty input returns no rows.
    An existing ``personal_data`` column is replaced.
    """
    return _with_spans(docs, model, "personal_data")


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder.

    All rows and columns are preserved, and a null text stays null.
    """
    spans_col = f"spans_{uuid4().hex}"
    annotated = _with_spans(docs, model, spans_col)
    return annotated.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
