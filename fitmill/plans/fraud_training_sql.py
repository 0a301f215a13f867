"""DuckDB reference SQL for the gradient descent queries in ``fraud_training``, using a recursive CTE."""

from fitmill.plans.shared_sql import COMPONENTS, PAYMENT_CTES, names, sigmoid_sql

_FEATURES = f"{COMPONENTS}, amount"
_NEXT_WEIGHTS = ", ".join(
    f"any_value(w[{i}]) - pow(10, rate_exponent) * avg(residual * x[{i}])"
    for i in range(1, 30)
)

_DESCENT_CTES = f"""
    examples AS (
        SELECT unnest([-5, -4, -3]) AS rate_exponent, label, [{_FEATURES}] AS x FROM usable
    ),
    descent AS (
        SELECT DISTINCT rate_exponent, 0 AS steps_done, repeat([0::DOUBLE], 29) AS w FROM examples
        UNION ALL
        SELECT rate_exponent, steps_done + 1, [{_NEXT_WEIGHTS}]
        FROM (
            SELECT *, {sigmoid_sql("list_dot_product(w, x)")} - label AS residual
            FROM descent JOIN examples USING (rate_exponent) WHERE steps_done < 100
        )
        GROUP BY rate_exponent, steps_done
    )"""

LOGISTIC_FIT_DESCENT = f"""
WITH RECURSIVE {PAYMENT_CTES}, {_DESCENT_CTES}
SELECT unnest({names(_FEATURES)}) AS feature, unnest(w) AS weight, (SELECT count(*) FROM usable) AS n_rows
FROM descent WHERE rate_exponent = -4 AND steps_done = 100
"""

DESCENT_CONVERGENCE = f"""
WITH RECURSIVE {PAYMENT_CTES}, {_DESCENT_CTES}
SELECT rate_exponent, steps_done, avg(ln(1 + exp(z)) - label * z) AS log_loss,
    avg((({sigmoid_sql("z")} >= 0.5) = (label = 1))::INT) AS train_accuracy
FROM (
    SELECT *, least(greatest(list_dot_product(w, x), -500), 500) AS z
    FROM descent JOIN examples USING (rate_exponent) WHERE steps_done IN (SELECT unnest(range(0, 101, 10)))
)
GROUP BY ALL
"""
