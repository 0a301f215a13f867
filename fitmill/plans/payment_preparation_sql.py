"""DuckDB SQL reference queries for the ``payment_preparation`` results that do not depend on randomness."""

from fitmill.plans.shared_sql import COMPONENTS, PAYMENT_FEATURES, PAYMENT_CTES, names

DROP_INCOMPLETE_ROWS = (
    "SELECT * FROM card_transactions WHERE NOT isnan(COLUMNS(*)::DOUBLE)"
)

STANDARDIZE_AMOUNT = """
WITH amounts AS (SELECT txn_id, CASE WHEN isfinite(amount) THEN amount END AS amount FROM card_transactions),
measured AS (
    SELECT *, avg(amount) OVER () AS amount_mean,
        CASE WHEN count(amount) OVER () = 1 THEN 0 ELSE stddev_samp(amount) OVER () END AS amount_deviation
    FROM amounts
)
SELECT txn_id, coalesce((amount - amount_mean) / nullif(amount_deviation, 0), 0 * amount) AS amount_scaled,
    amount_mean, amount_deviation
FROM measured
"""

LABELED_EXAMPLES = f"""
WITH {PAYMENT_CTES}
SELECT txn_id, label::DOUBLE AS label,
    [time_sec, {COMPONENTS}, coalesce((amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0), 0)]
    AS features
FROM complete
"""

CLASS_COUNTS = """
SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_normal,
    count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS n_other, n_fraud / nullif(n_normal, 0) AS fraud_ratio
FROM card_transactions
"""

VECTOR_MEAN_BY_CLASS = f"""
WITH {PAYMENT_CTES}
SELECT label, feature, count(*) AS n_rows, avg(x) AS mean_value
FROM (SELECT label, unnest({names(PAYMENT_FEATURES)}) AS feature, unnest([{PAYMENT_FEATURES}]) AS x FROM usable)
GROUP BY ALL
"""
