"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.baselines`."""

from shelfcast.plans.shared_sql import (
    OUTCOME_COUNTS,
    SERIES_WINDOW,
    expand_template,
    build_query,
)

PERSISTENCE_CONFUSION = build_query("""
    SELECT a::INT AS label, p::INT AS prediction, count(store_nbr) AS n_rows
    FROM range(2) actual(a) CROSS JOIN range(2) predicted(p)
    LEFT JOIN labelled ON labelled.label = a AND ordered = p GROUP BY a, p""")

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
PERSISTENCE_BASELINE = build_query(
    f"""
    SELECT * FROM classes
    UNION ALL
    SELECT store_nbr, 'macro', {expand_template("avg({})", _METRIC_COLUMNS)}, sum(support)::BIGINT, min(accuracy)
    FROM classes GROUP BY store_nbr
    UNION ALL
    SELECT store_nbr, 'weighted', {expand_template("sum({} * support) / sum(support)", _METRIC_COLUMNS)},
           sum(support)::BIGINT, min(accuracy)
    FROM classes GROUP BY store_nbr""",
    classes="""
        SELECT store_nbr, c::VARCHAR AS report_row,
               coalesce(avg((label = c)::INT) FILTER (ordered = c), 0) AS precision_score,
               coalesce(avg((ordered = c)::INT) FILTER (label = c), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1_score,
               count(*) FILTER (label = c) AS support, avg((label = ordered)::INT) AS accuracy
        FROM cohort, range(2) kinds(c) GROUP BY store_nbr, c""",
)

BINARY_METRICS = build_query(
    f"""
    SELECT store_nbr, {OUTCOME_COUNTS}, (tp + tn) / count(*) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
    FROM (SELECT *, ordered AS prediction FROM held_out WHERE split = 'test') GROUP BY store_nbr"""
)

BASELINE_CROSS_VALIDATION = build_query("""
    SELECT *, avg(accuracy) OVER () AS mean_accuracy
    FROM (SELECT fold, min(week_start) FILTER (fold_role = 'validate') AS first_week,
                 max(week_start) AS last_week, count(*) FILTER (fold_role = 'train') AS n_train,
                 count(*) FILTER (fold_role = 'validate') AS n_valid,
                 avg((ordered = label)::INT) FILTER (fold_role = 'validate') AS accuracy
          FROM fold_cells GROUP BY fold)""")

ABOVE_AVERAGE_BASELINE = build_query(
    f"""
    SELECT store_nbr, count(DISTINCT item_nbr) FILTER (prediction = 1) AS n_items_above,
           {OUTCOME_COUNTS}, (tp + tn) / count(*) AS accuracy
    FROM held_out JOIN rule USING (store_nbr, item_nbr) WHERE split = 'test' GROUP BY store_nbr""",
    rule="""
        SELECT *, (total > avg(total) OVER (PARTITION BY store_nbr))::INT AS prediction
        FROM (SELECT store_nbr, item_nbr, count(*) FILTER (label = 1 AND split = 'train') AS total
              FROM held_out GROUP BY ALL)""",
)

_VOLUMES = f"""
    SELECT store_nbr, label, round(sum(units) OVER (w ROWS 11 PRECEDING), 3) + 0.0 AS score
    FROM recorded WHERE label IS NOT NULL {SERIES_WINDOW}"""

ROC_POINTS = build_query(
    """
    SELECT row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, *,
           tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
    FROM (FROM corners UNION ALL SELECT NULL, 0, 0)""",
    volumes=_VOLUMES,
    corners="""
        SELECT *
        FROM (SELECT DISTINCT score AS threshold,
                     (sum(label) OVER (ORDER BY score DESC))::BIGINT AS tp,
                     (sum(1 - label) OVER (ORDER BY score DESC))::BIGINT AS fp
              FROM volumes)
        WINDOW w AS (ORDER BY threshold DESC)
        QUALIFY (lag(tp) OVER w + lead(tp) OVER w = 2 * tp
                 AND lag(fp) OVER w + lead(fp) OVER w = 2 * fp) IS NOT TRUE""",
)

# AUC from the Mann-Whitney U statistic: the positives' mid-rank sum minus its minimum value.
_AUC_TEMPLATE = """(sum(label * {0}) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0)"""
ROC_AUC = build_query(
    f"""
    SELECT store_nbr, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           {_AUC_TEMPLATE.format("store_rank")} AS store_auc,
           (SELECT {_AUC_TEMPLATE.format("chain_rank")} FROM ranked) AS chain_auc
    FROM ranked GROUP BY store_nbr""",
    volumes=_VOLUMES,
    ranked="""
        SELECT *, (rank() OVER s + count(*) OVER s) / 2 AS store_rank,
               (rank() OVER c + count(*) OVER c) / 2 AS chain_rank
        FROM volumes WINDOW s AS (PARTITION BY store_nbr ORDER BY score), c AS (ORDER BY score)""",
)
