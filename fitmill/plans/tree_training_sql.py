"""DuckDB SQL reference queries for the exact trees in ``tree_training``, using exhaustive split search."""

from fitmill.plans.shared_sql import TREE_FEATURES, TRIP_CTES, names

_FEATURE_NAMES = names(TREE_FEATURES)


def _examples_sql(source: str, tree_key: str = "0") -> str:
    return f"""
    SELECT {tree_key} AS tree, 1::BIGINT AS node_id, [{TREE_FEATURES}] AS xs, trip_duration::HUGEINT AS y FROM {source}"""


def _split_candidates_sql(examples: str) -> str:
    """Build a query with one row per node, feature and distinct value. Sums are exact, so equivalent splits tie."""
    return f"""
    SELECT *, {_FEATURE_NAMES}[feature_no] AS feature, n_total - n_left AS n_right,
        (
            sum_sq_total * n_left * n_right - sum_left * sum_left * n_right
            - (sum_total - sum_left) * (sum_total - sum_left) * n_left
        ) / nullif(n_left * n_right * n_total, 0) AS score
    FROM (
        SELECT tree, node_id, feature_no, x, (x + lead(x) OVER upwards) / 2 AS threshold,
            (sum(count(*)) OVER upwards)::BIGINT AS n_left, (sum(count(*)) OVER whole)::BIGINT AS n_total,
            sum(sum(y)) OVER upwards AS sum_left, sum(sum(y)) OVER whole AS sum_total,
            sum(sum(y * y)) OVER upwards AS sum_sq_left, sum(sum(y * y)) OVER whole AS sum_sq_total
        FROM (SELECT tree, node_id, y, generate_subscripts(xs, 1) AS feature_no, unnest(xs) AS x FROM {examples})
        GROUP BY tree, node_id, feature_no, x
        WINDOW whole AS (PARTITION BY tree, node_id, feature_no),
            upwards AS (PARTITION BY tree, node_id, feature_no ORDER BY x)
    )"""


def _grow_tree_ctes(examples: str, max_depth: int) -> str:
    """Build CTEs that fit trees to the examples level by level, with the result in ``nodes``."""
    ctes = [f"level_0 AS MATERIALIZED ({examples})"]
    for depth in range(max_depth):
        ctes.append(f"""
        splits_{depth} AS MATERIALIZED (
            SELECT tree, node_id, feature_no, feature, threshold FROM ({_split_candidates_sql(f"level_{depth}")})
            WHERE least(n_left, n_right) >= 5 AND sum_sq_total * n_total > sum_total * sum_total
            QUALIFY row_number() OVER (PARTITION BY tree, node_id ORDER BY score, feature_no, threshold) = 1
        ),
        level_{depth + 1} AS MATERIALIZED (
            SELECT e.tree, 2 * e.node_id + (xs[feature_no] > threshold)::INT AS node_id, xs, y
            FROM level_{depth} e JOIN splits_{depth} s ON e.tree IS NOT DISTINCT FROM s.tree AND e.node_id = s.node_id
        )""")
    levels = " UNION ALL ".join(
        f"SELECT *, {depth} AS node_depth FROM level_{depth}"
        for depth in range(max_depth + 1)
    )
    splits = " UNION ALL ".join(
        f"SELECT * FROM splits_{depth}" for depth in range(max_depth)
    )
    return f"""{", ".join(ctes)},
    nodes AS MATERIALIZED (
        SELECT v.tree, v.node_id, node_depth, feature_no, feature, threshold, count(*) AS n_rows,
            avg(y) AS prediction, count(*) * var_pop(y) AS squared_error
        FROM ({levels}) v LEFT JOIN ({splits}) s ON v.tree IS NOT DISTINCT FROM s.tree AND v.node_id = s.node_id
        GROUP BY ALL
    )"""


_ROUNDED_DISTANCE_EXAMPLES = f"({_examples_sql('(SELECT * REPLACE (round(distance_km, 3) AS distance_km) FROM cleaned)')})"
_NODE_COLUMNS = "node_id, node_depth, feature, threshold, n_rows, prediction"

RUNNING_LABEL_MOMENTS = f"""
WITH {TRIP_CTES}
SELECT feature, x AS feature_value, n_left AS n_upto, sum_left::DOUBLE AS sum_upto, sum_sq_left::DOUBLE AS sum_sq_upto,
    n_total, sum_total::DOUBLE AS sum_total, sum_sq_total::DOUBLE AS sum_sq_total
FROM ({_split_candidates_sql(_ROUNDED_DISTANCE_EXAMPLES)})
"""

SPLIT_SCORES = f"""
WITH {TRIP_CTES}
SELECT feature, threshold, n_left, n_right, score FROM ({_split_candidates_sql(_ROUNDED_DISTANCE_EXAMPLES)}) WHERE least(n_left, n_right) >= 5
"""

BEST_SPLIT = f"""
WITH {TRIP_CTES}
SELECT feature, threshold, n_left, n_right, score,
    row_number() OVER (ORDER BY score, feature_no, threshold) = 1 AS is_best
FROM ({_split_candidates_sql(f"({_examples_sql('cleaned')})")}) WHERE least(n_left, n_right) >= 5
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY score, threshold) = 1
"""

TREE_FIT_EXACT = f"WITH {TRIP_CTES}, {_grow_tree_ctes(_examples_sql('cleaned'), 5)} SELECT {_NODE_COLUMNS} FROM nodes"

TREE_FIT_BY_FLEET = f"""
WITH {TRIP_CTES}, {_grow_tree_ctes(_examples_sql("cleaned", "fleet_id"), 2)} SELECT tree AS fleet_id, {_NODE_COLUMNS} FROM nodes
"""

FEATURE_IMPORTANCES = f"""
WITH {TRIP_CTES}, {_grow_tree_ctes(_examples_sql("cleaned"), 5)},
gains AS (
    SELECT parent.node_id, parent.feature, any_value(parent.squared_error) - sum(child.squared_error) AS gain
    FROM nodes parent JOIN nodes child ON child.node_id // 2 = parent.node_id GROUP BY ALL
)
SELECT feature, count(gain)::INT AS n_splits,
    coalesce(sum(gain) / nullif((SELECT sum(gain) FROM gains), 0), 0) AS importance,
    (SELECT max(node_depth) FROM nodes) AS tree_depth, (SELECT count(*)::INT FROM nodes) AS n_nodes,
    (SELECT count(*)::INT FROM nodes WHERE feature IS NULL) AS n_leaves
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature) LEFT JOIN gains USING (feature) GROUP BY feature
"""

TREE_DEPTH_HOLDOUT = f"""
WITH RECURSIVE {TRIP_CTES},
sides AS (
    SELECT *, date_trunc('month', pickup_datetime) = max(date_trunc('month', pickup_datetime)) OVER () AS held
    FROM cleaned
),
{_grow_tree_ctes(_examples_sql("sides WHERE NOT held"), 5)},
descent AS (
    SELECT 0 AS max_depth, tree AS held, node_id, xs, y FROM ({_examples_sql("sides", "held")})
    UNION ALL
    SELECT max_depth + 1, held, coalesce(2 * node_id + (xs[feature_no] > threshold)::INT, node_id), xs, y
    FROM descent JOIN nodes USING (node_id) WHERE max_depth < 5
)
SELECT max_depth, (count(DISTINCT node_id) FILTER (NOT held))::INT AS n_leaves,
    count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held) AS n_holdout,
    sqrt(avg(pow(prediction - y, 2)) FILTER (NOT held)) AS train_rmse,
    sqrt(avg(pow(prediction - y, 2)) FILTER (held)) AS holdout_rmse,
    avg(abs(prediction - y)) FILTER (held) AS holdout_mae
FROM descent JOIN nodes USING (node_id) GROUP BY max_depth
"""
