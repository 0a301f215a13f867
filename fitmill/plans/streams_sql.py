"""DuckDB SQL reference queries that compute the final results of ``streams`` in a single batch."""

from fitmill.plans.shared_sql import (
    CONFUSION_COUNTS,
    ERROR_METRICS,
    LINE_CTES,
    PAYMENT_CTES,
    R2,
    TRIP_CTES,
    tree_traversal_ctes,
)

STREAM_TRIP_INGEST = f"""
WITH {LINE_CTES}
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS n_trips, sum(trip_duration) AS total_duration,
    sum(distance_km) AS total_distance_km, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM loaded_trips GROUP BY ALL
"""

STREAM_FRAUD_ALERTS = f"""
WITH {PAYMENT_CTES} SELECT model_name, txn_id, time_sec, amount, probability FROM all_margins WHERE margin > 0
"""

STREAM_FRAUD_HOURLY_QUALITY = f"""
WITH {PAYMENT_CTES}
SELECT model_name, floor(time_sec / 3600)::BIGINT AS hour_no, {CONFUSION_COUNTS},
    tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall
FROM margins GROUP BY model_name, hour_no
"""

STREAM_PREDICTION_UPSERT = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("requests")}
SELECT model_name, id, pickup_datetime, prediction AS trip_duration FROM scored
QUALIFY row_number() OVER (PARTITION BY model_name, id ORDER BY pickup_datetime DESC, prediction DESC) = 1
"""

STREAM_TRIP_DAILY_ERROR = f"""
WITH RECURSIVE {TRIP_CTES}, {tree_traversal_ctes("valid")}
SELECT model_name, pickup_datetime::DATE AS pickup_date, count(*) AS n_rows, {ERROR_METRICS}, {R2} FROM scored GROUP BY ALL
"""
