"""DuckDB SQL reference queries for ``tree_scoring``."""

from fitmill.plans.shared_sql import (
    ERROR_METRICS,
    MSE,
    R2,
    TRIP_CTES,
    tree_traversal_ctes,
)

_ALL_TREE_NAMES = "unnest((SELECT list(model_name) FROM duration_trees))"

TREE_PREDICT = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("trips")}
SELECT model_name, id, trip_duration AS actual, node_id AS leaf_id, prediction FROM scored
UNION ALL SELECT {_ALL_TREE_NAMES}, id, trip_duration, NULL, NULL FROM trips WHERE NOT scorable
"""

WRITE_PREDICTIONS_CSV = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("requests")}
SELECT model_name, id, prediction AS trip_duration FROM scored
UNION ALL SELECT {_ALL_TREE_NAMES}, id, NULL FROM requests WHERE NOT scorable
"""

ROUTE_ROWS = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("valid")}
SELECT model_name, node_id, feature IS NULL AS is_leaf, count(trip_duration) AS n_rows,
    coalesce(avg(trip_duration), 0) AS mean_duration, var_pop(trip_duration) AS variance_duration
FROM tree_nodes LEFT JOIN walk USING (model_name, node_id) GROUP BY ALL
"""

REGRESSION_REPORT = f"""
WITH RECURSIVE {TRIP_CTES},
sorted AS (
    SELECT *, 'inlier' AS dataset FROM cleaned
    UNION ALL SELECT *, 'outlier' FROM (SELECT * FROM valid EXCEPT ALL SELECT * FROM cleaned)
),
{tree_traversal_ctes("sorted")}
SELECT model_name, dataset, count(*) AS n_rows, {MSE} AS mse, {ERROR_METRICS}, {R2} FROM scored GROUP BY ALL
"""

REGRESSION_ERROR_BY_FLEET = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("valid")}
SELECT model_name, fleet_id, count(*) AS n_rows, {ERROR_METRICS},
    quantile_cont(abs(prediction - trip_duration), 0.5) AS median_abs_error,
    quantile_cont(abs(prediction - trip_duration), 0.9) AS p90_abs_error
FROM scored GROUP BY ALL
"""

LARGEST_PREDICTION_ERRORS = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("cleaned")}
SELECT model_name,
    (row_number() OVER (
        PARTITION BY model_name
        ORDER BY abs(prediction - trip_duration) DESC, id, pickup_datetime, trip_duration, prediction, distance_km
    ))::INT AS error_rank,
    id, pickup_datetime, distance_km, trip_duration AS actual, prediction
FROM scored QUALIFY error_rank <= 10
"""
