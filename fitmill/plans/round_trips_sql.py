"""DuckDB SQL reference queries for the ``round_trips`` results that do not depend on randomness."""

from fitmill.plans.shared_sql import TRIP_CTES, tree_traversal_ctes
from fitmill.plans.tree_training_sql import TREE_FIT_EXACT

TRIP_PREDICTION_AFTER_TRAINING = f"""
WITH RECURSIVE {TRIP_CTES},
duration_trees AS (
    SELECT 'trained' AS model_name, list(struct_pack(node_id, feature, threshold, leaf_value := prediction)) AS nodes
    FROM ({TREE_FIT_EXACT})
),
{tree_traversal_ctes("requests")}
SELECT model_name, id, pickup_datetime, node_id AS leaf_id, prediction AS trip_duration FROM scored
UNION ALL SELECT 'trained', id, pickup_datetime, NULL, NULL FROM requests WHERE NOT scorable
"""
