"""DuckDB reference SQL for the deterministic, exact queries in ``trip_preparation``."""

from fitmill.plans.shared_sql import (
    COORDINATES,
    TREE_FEATURES,
    TRIP_CTES,
    with_fences_sql,
)

_OUTPUT_COLUMNS = f"""id, pickup_datetime, pickup_hour, pickup_weekday, pickup_month, pickup_day_of_year, pickup_day_of_week,
    passenger_count, {COORDINATES}, distance_km"""

TRIP_FEATURES = f"""
WITH {TRIP_CTES}
SELECT 'trip' AS origin, {_OUTPUT_COLUMNS}, trip_duration FROM trips UNION ALL SELECT 'request', {_OUTPUT_COLUMNS}, NULL FROM requests
"""

FILTER_VALID_TRIPS = f"WITH {TRIP_CTES} SELECT id, pickup_datetime, passenger_count, distance_km, trip_duration FROM valid"

IQR_FILTER_EXACT = f"""
WITH {TRIP_CTES}
SELECT id, distance_km, lower_fence, upper_fence FROM ({with_fences_sql("trips", "distance_km")})
WHERE distance_km BETWEEN lower_fence AND upper_fence
"""

IQR_FILTER_CHAIN = f"WITH {TRIP_CTES} SELECT id, pickup_datetime, distance_km, trip_duration FROM cleaned"

IQR_FENCES_BY_FLEET = """
WITH fenced AS (
    SELECT fleet_id, trip_duration,
        quantile_cont(trip_duration::DOUBLE, 0.25) OVER fleet AS q1,
        quantile_cont(trip_duration::DOUBLE, 0.75) OVER fleet AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM taxi_trips WHERE trip_duration IS NOT NULL
    WINDOW fleet AS (PARTITION BY fleet_id)
)
SELECT fleet_id, count(*) AS n_trips, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (trip_duration < lower_fence) AS n_below, count(*) FILTER (trip_duration > upper_fence) AS n_above
FROM fenced GROUP BY ALL
"""

_CONDITIONS = {
    "complete": "scorable AND trip_duration IS NOT NULL",
    "positive": "passenger_count > 0 AND trip_duration > 0 AND distance_km > 0",
}
_FENCED_COLUMNS = {"distance": "distance_km", "duration": "trip_duration"}


def _funnel_sql(recipe: str, *stages: str) -> str:
    ctes = ["after_0 AS (SELECT * FROM trips)"]
    stage_queries = []
    for stage_no, stage in enumerate(stages, 1):
        if stage in _CONDITIONS:
            input_sql = f"SELECT *, NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence FROM after_{stage_no - 1}"
            predicate = _CONDITIONS[stage]
        else:
            input_sql = with_fences_sql(f"after_{stage_no - 1}", _FENCED_COLUMNS[stage])
            predicate = f"{_FENCED_COLUMNS[stage]} BETWEEN lower_fence AND upper_fence"
        ctes.append(
            f"after_{stage_no} AS (SELECT * EXCLUDE (lower_fence, upper_fence) FROM ({input_sql}) WHERE {predicate})"
        )
        stage_queries.append(f"""
        SELECT '{recipe}' AS recipe, {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS rows_in,
            count(*) FILTER ({predicate}) AS rows_out, min(lower_fence) AS lower_fence, min(upper_fence) AS upper_fence
        FROM ({input_sql})""")
    return f"(WITH {', '.join(ctes)} {' UNION ALL '.join(stage_queries)})"


TRIP_CLEANING_FUNNEL = f"""
WITH {TRIP_CTES}
{_funnel_sql("duration_first", "complete", "positive", "duration", "distance")}
UNION ALL {_funnel_sql("distance_first", "complete", "positive", "distance", "duration")}
UNION ALL {_funnel_sql("fences_only", "complete", "distance", "duration")}
"""

LABEL_MOMENTS = """
SELECT count(trip_duration) AS n_rows, coalesce(avg(trip_duration), 0) AS mean_duration,
    var_pop(trip_duration) AS variance_duration
FROM taxi_trips
"""

_QUARTILES = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, {percent} AS percent, count({measure}) AS n_values,
        quantile_cont({measure}::DOUBLE, {percent / 100}) AS quantile
    FROM trips"""
    for measure in ("trip_duration", "distance_km")
    for percent in (25, 50, 75)
)

QUANTILES_EXACT = f"WITH {TRIP_CTES} {_QUARTILES}"

TRIP_HOURLY_PROFILE = f"""
WITH {TRIP_CTES}
SELECT pickup_hour, count(*) AS n_trips, avg(distance_km) AS mean_distance_km, avg(trip_duration) AS mean_duration
FROM cleaned GROUP BY ALL
"""

_COMPARISONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, (SELECT count(*) FROM cleaned) AS n_train, count(*) AS n_scoring,
        (SELECT avg({name}) FROM cleaned) AS train_mean, avg({name}) AS scoring_mean,
        (SELECT min({name})::DOUBLE FROM cleaned) AS train_min, (SELECT max({name})::DOUBLE FROM cleaned) AS train_max,
        count(*) FILTER (
            {name} < (SELECT min({name}) FROM cleaned) OR {name} > (SELECT max({name}) FROM cleaned)
        ) AS n_outside
    FROM requests WHERE scorable""" for name in TREE_FEATURES.split(", "))

TRAIN_SCORING_FEATURE_COMPARISON = f"WITH {TRIP_CTES} {_COMPARISONS}"
