"""DuckDB reference SQL for the ``fraud_scoring`` queries."""

from fitmill.plans.shared_sql import (
    CONFUSION_COUNTS,
    PAYMENT_FEATURES,
    PAYMENT_CTES,
    names,
)

LOGISTIC_SCORE = f"""
WITH {PAYMENT_CTES}
SELECT model_name, txn_id, margin, probability,
    (probability > 0.5)::INT AS prediction, (probability >= 0.5)::INT AS prediction_inclusive
FROM all_margins
"""

LOGISTIC_GRADIENT = f"""
WITH {PAYMENT_CTES}
SELECT model_name, feature, avg((probability - label) * x) AS gradient, count(*) AS n_rows
FROM (SELECT *, unnest({names(PAYMENT_FEATURES)}) AS feature, unnest([{PAYMENT_FEATURES}]) AS x FROM margins)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {PAYMENT_CTES},
counts AS (SELECT model_name, {CONFUSION_COUNTS} FROM margins GROUP BY ALL),
classes AS (
    SELECT *, hits / nullif(n_true, 0) AS class_recall, coalesce(hits / nullif(n_predicted, 0), 0) AS class_precision,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM (
        SELECT *, unnest([tp, tn]) AS hits, unnest([tp + fn, tn + fp]) AS n_true,
            unnest([tp + fp, tn + fn]) AS n_predicted
        FROM counts
    )
)
SELECT model_name, tp, fp, tn, fn, sum(hits) / sum(n_true) AS accuracy,
    sum(n_true * class_precision) / sum(n_true) AS weighted_precision,
    sum(n_true * class_recall) / sum(n_true) AS weighted_recall,
    sum(n_true * class_f1) / sum(n_true) AS weighted_f1,
    CASE WHEN count(class_recall) = 2 THEN avg(class_recall) END AS hard_auc
FROM classes GROUP BY ALL
"""

ROC_AUC = f"""
WITH {PAYMENT_CTES},
ranked AS (
    SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY margin)
        + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS mid_rank
    FROM margins
)
SELECT model_name, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_normal,
    (sum(label * mid_rank) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_normal, 0) AS auc
FROM ranked GROUP BY model_name
"""

ROC_CURVE_EXACT = f"""
WITH {PAYMENT_CTES},
ranked AS (
    SELECT model_name, margin AS cut_margin, row_number() OVER downwards AS place,
        sum(label) OVER downwards / nullif(sum(label) OVER model, 0) AS true_positive_rate,
        sum(1 - label) OVER downwards / nullif(sum(1 - label) OVER model, 0) AS false_positive_rate
    FROM margins
    WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY margin DESC)
),
points AS (
    SELECT *, (n_rows * point_no + 999) // 1000 AS place
    FROM (SELECT model_name, unnest(range(1, 1001))::INT AS point_no, count(*) AS n_rows FROM margins GROUP BY 1)
)
SELECT model_name, point_no, n_rows, cut_margin, true_positive_rate, false_positive_rate
FROM points JOIN ranked USING (model_name, place)
"""

PRECISION_RECALL_AREA = f"""
WITH {PAYMENT_CTES}
SELECT model_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_fraud,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY model_name ORDER BY margin DESC) AS precision_here FROM margins)
GROUP BY ALL
"""

FRAUD_THRESHOLD_SWEEP = f"""
WITH {PAYMENT_CTES},
trials AS (
    SELECT *, probability > threshold_percent / 100 AS flagged
    FROM (SELECT model_name, label, amount, probability, unnest(range(1, 100))::INT AS threshold_percent FROM margins)
)
SELECT model_name, threshold_percent, count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (flagged AND label = 1) AS n_caught,
    coalesce(sum(amount) FILTER (flagged AND label = 1), 0) AS amount_caught,
    n_caught / nullif(n_flagged, 0) AS fraud_precision, n_caught / nullif(sum(label), 0) AS fraud_recall
FROM trials GROUP BY model_name, threshold_percent
"""
