"""Shared CTEs and SQL fragments for the DuckDB reference queries."""

COMPONENTS = ", ".join(f"v{number}" for number in range(1, 29))
PAYMENT_FEATURES = f"time_sec, {COMPONENTS}, amount"
COORDINATES = "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"
TREE_FEATURES = f"pickup_hour, pickup_weekday, pickup_month, pickup_day_of_year, passenger_count, {COORDINATES}, distance_km"


def names(columns: str) -> str:
    """Convert comma-separated column names to a SQL list literal."""
    return str(columns.split(", "))


def all_finite_sql(columns: str) -> str:
    """Build a predicate that checks whether all columns are finite. It never evaluates to null."""
    return (
        "coalesce("
        + " AND ".join(f"isfinite({name})" for name in columns.split(", "))
        + ", false)"
    )


def sigmoid_sql(margin: str) -> str:
    """Build a sigmoid expression that converts a margin to a probability. The margin must not be null."""
    return f"1 / (1 + exp(-least(greatest({margin}, -500), 500)))"


def trip_features_sql(source: str) -> str:
    """Build a query that adds calendar features, haversine distance and a ``scorable`` flag to trips."""
    return f"""
    SELECT *,
        hour(pickup_datetime)::INT AS pickup_hour,
        (isodow(pickup_datetime) - 1)::INT AS pickup_weekday,
        month(pickup_datetime)::INT AS pickup_month,
        dayofyear(pickup_datetime)::INT AS pickup_day_of_year,
        (dayofweek(pickup_datetime) + 1)::INT AS pickup_day_of_week,
        CASE WHEN {all_finite_sql(COORDINATES)} THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
            pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
            + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)
        )))) END AS distance_km,
        pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL AND distance_km IS NOT NULL AS scorable
    FROM {source}"""


def with_fences_sql(source: str, column: str) -> str:
    """Build a query that adds a column's IQR fences to every row as ``lower_fence`` and ``upper_fence``."""
    q1, q3 = (
        f"(SELECT quantile_cont({column}::DOUBLE, {p}) FROM {source})"
        for p in (0.25, 0.75)
    )
    fence_offset = f"1.5 * ({q3} - {q1})"
    return f"SELECT *, {q1} - {fence_offset} AS lower_fence, {q3} + {fence_offset} AS upper_fence FROM {source}"


def drop_outliers_sql(source: str, column: str) -> str:
    """Build a query that keeps only the rows within a column's IQR fences."""
    return f"""
    SELECT * EXCLUDE (lower_fence, upper_fence) FROM ({with_fences_sql(source, column)})
    WHERE {column} BETWEEN lower_fence AND upper_fence"""


def tree_traversal_ctes(source: str) -> str:
    """Build CTEs for each scorable row's decision path (``walk``) and leaf (``scored``) in every stored tree."""
    return f"""
    tree_nodes AS (SELECT model_name, unnest(nodes, recursive := true) FROM duration_trees),
    walk AS (
        SELECT *, unnest((SELECT list(model_name) FROM duration_trees)) AS model_name, 1::BIGINT AS node_id
        FROM {source} WHERE scorable
        UNION ALL
        SELECT walk.* REPLACE (
            2 * walk.node_id + ([{TREE_FEATURES}][list_position({names(TREE_FEATURES)}, feature)] > threshold)::INT
            AS node_id
        )
        FROM walk JOIN tree_nodes USING (model_name, node_id) WHERE feature IS NOT NULL
    ),
    scored AS (
        SELECT walk.*, leaf_value AS prediction
        FROM walk JOIN tree_nodes USING (model_name, node_id) WHERE feature IS NULL
    )"""


def is_number_sql(text: str) -> str:
    """Build a predicate that checks whether a string is a finite decimal number. It never evaluates to null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"coalesce(regexp_full_match({text}, '{pattern}') AND isfinite(try_cast({text} AS DOUBLE)), false)"


def _trip_line_checks_sql(
    table: str, min_fields: int, numeric_fields: dict[str, int]
) -> str:
    pickup_time = "try_strptime(fields[3], '%Y-%m-%d %H:%M:%S')"
    time_pattern = "[0-9]{4}(-[0-9][0-9]?){2} [0-9][0-9]?(:[0-9][0-9]?){2}"
    return f"""
    SELECT *, fields[1] AS id, {pickup_time} AS pickup_datetime,
        {", ".join(f"try_cast(fields[{index + 1}] AS DOUBLE) AS {name}" for name, index in numeric_fields.items())},
        CASE
            WHEN len(fields) < {min_fields} THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[3], '{time_pattern}') OR {pickup_time} IS NULL THEN 'bad_time'
            WHEN NOT ({" AND ".join(is_number_sql(f"fields[{index + 1}]") for index in numeric_fields.values())}) THEN 'bad_number'
        END AS fault
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM {table})"""


_NUMERIC_COLUMNS = ["passenger_count", *COORDINATES.split(", "), "trip_duration"]

LINE_CTES = f"""
    trip_lines_checked AS ({_trip_line_checks_sql("trip_lines", 11, dict(zip(_NUMERIC_COLUMNS, (4, 5, 6, 7, 8, 10))))}),
    request_lines_checked AS ({_trip_line_checks_sql("request_lines", 8, dict(zip(_NUMERIC_COLUMNS, (3, 4, 5, 6, 7))))}),
    card_fields AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda field: regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1')
        ) AS fields
        FROM card_lines
    ),
    card_lines_checked AS (
        SELECT *, CASE
            WHEN len(fields) <> 31 THEN 'bad_shape'
            WHEN NOT list_bool_and(list_transform(fields[2:], lambda field: {is_number_sql("field")})) THEN 'bad_number'
        END AS fault
        FROM card_fields
    ),
    loaded_trips AS ({trip_features_sql("(SELECT * FROM trip_lines_checked WHERE fault IS NULL)")}),
    loaded_requests AS ({trip_features_sql("(SELECT * FROM request_lines_checked WHERE fault IS NULL)")})"""

TRIP_CTES = f"""
    trips AS ({trip_features_sql("taxi_trips")}),
    requests AS ({trip_features_sql("trip_requests")}),
    valid AS (SELECT * FROM trips WHERE scorable AND passenger_count > 0 AND trip_duration > 0 AND distance_km > 0),
    ordinary_distance AS ({drop_outliers_sql("valid", "distance_km")}),
    cleaned AS ({drop_outliers_sql("ordinary_distance", "trip_duration")})"""

_MARGIN = " + ".join(
    f"weights[{index}] * {name}"
    for index, name in enumerate(PAYMENT_FEATURES.split(", "), 1)
)

PAYMENT_CTES = f"""
    complete AS (SELECT * FROM card_transactions WHERE {all_finite_sql(PAYMENT_FEATURES)} AND label IS NOT NULL),
    usable AS (SELECT * FROM complete WHERE label IN (0, 1)),
    all_margins AS (
        SELECT *,
            CASE WHEN {all_finite_sql(PAYMENT_FEATURES)} THEN intercept + {_MARGIN} END AS margin,
            CASE WHEN margin IS NOT NULL THEN {sigmoid_sql("margin")} END AS probability
        FROM (SELECT *, unnest((SELECT list(m) FROM fraud_models m), max_depth := 2) FROM card_transactions)
    ),
    margins AS (SELECT * FROM all_margins WHERE margin IS NOT NULL AND label IN (0, 1))"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND margin > 0) AS tp, count(*) FILTER (label = 0 AND margin > 0) AS fp,
    count(*) FILTER (label = 0 AND margin <= 0) AS tn, count(*) FILTER (label = 1 AND margin <= 0) AS fn"""

MSE = "avg(pow(prediction - trip_duration, 2))"
ERROR_METRICS = f"sqrt({MSE}) AS rmse, avg(abs(prediction - trip_duration)) AS mae"
R2 = f"1 - {MSE} / nullif(var_pop(trip_duration), 0) AS r2"
