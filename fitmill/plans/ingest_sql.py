"""DuckDB SQL reference queries for ``ingest``."""

from fitmill.plans.shared_sql import (
    COMPONENTS,
    COORDINATES,
    LINE_CTES,
    PAYMENT_FEATURES,
    TREE_FEATURES,
)

CSV_SCAN_INFERRED = "SELECT * REPLACE (nullif(id, '') AS id, nullif(meter_flag, '') AS meter_flag) FROM taxi_trips"

TEXT_SCAN_WITHOUT_HEADER = """
SELECT * FROM trip_lines WHERE line_text <> (SELECT arg_min(line_text, line_id) FROM trip_lines)
"""

_CARD_COLUMNS = [*COMPONENTS.split(", "), "amount", "label"]

LOAD_TRANSACTIONS = f"""
WITH {LINE_CTES}
SELECT line_id, {", ".join(f"fields[{index}]::DOUBLE AS {name}" for index, name in enumerate(_CARD_COLUMNS, 2))}
FROM card_lines_checked WHERE fault IS NULL
"""

LOAD_LABELED_TRIPS = f"""
WITH {LINE_CTES} SELECT line_id, id, pickup_datetime, {TREE_FEATURES}, trip_duration FROM loaded_trips
"""

LOAD_UNLABELED_TRIPS = f"WITH {LINE_CTES} SELECT line_id, id, pickup_datetime, {TREE_FEATURES} FROM loaded_requests"

_CLASSIFIED_LINES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, line_id, file_name, line_text, CASE
        WHEN fault IS NULL THEN 'accepted'
        WHEN line_text = (SELECT arg_min(line_text, line_id) FROM {table}) THEN 'header'
        ELSE fault
    END AS reject_reason
    FROM {table}_checked""" for table in ("card_lines", "trip_lines", "request_lines"))

CSV_FILE_VALIDATION = f"""
WITH {LINE_CTES}
SELECT table_name, file_name, count(*) AS n_lines,
    count(*) FILTER (reject_reason = 'accepted') AS n_accepted,
    count(*) FILTER (reject_reason = 'header') AS n_header,
    count(*) FILTER (reject_reason = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (reject_reason = 'bad_time') AS n_bad_time,
    count(*) FILTER (reject_reason = 'bad_number') AS n_bad_number,
    min(line_id) FILTER (reject_reason LIKE 'bad%') AS first_bad_line_id
FROM ({_CLASSIFIED_LINES}) GROUP BY ALL
"""

REJECTED_LINES = f"WITH {LINE_CTES} SELECT * FROM ({_CLASSIFIED_LINES}) WHERE reject_reason LIKE 'bad%'"


def _missing_values_sql(table: str, double_cols: str, other_cols: str) -> str:
    as_double = {name: name for name in double_cols.split(", ")} | dict.fromkeys(
        other_cols.split(", "), "0::DOUBLE"
    )
    is_missing = {
        name: f"({name} IS NULL OR isnan({value}))" for name, value in as_double.items()
    }
    n_missing = " + ".join(f"{condition}::INT" for condition in is_missing.values())
    column_stats = ", ".join(f"""{{
            column_name: '{name}', n_rows: count(*), n_null: count(*) - count({name}),
            n_nan: count(*) FILTER (isnan({value})), n_infinite: count(*) FILTER (isinf({value})),
            n_only_missing: count(*) FILTER ({is_missing[name]} AND n_gaps = 1)
        }}""" for name, value in as_double.items())
    return f"""
    SELECT '{table}' AS table_name, unnest([{column_stats}], recursive := true)
    FROM (SELECT *, {n_missing} AS n_gaps FROM {table})"""


_REQUEST_NON_DOUBLE_COLUMNS = (
    "id, fleet_id, pickup_datetime, passenger_count, meter_flag"
)

MISSING_VALUE_PROFILE = f"""
{_missing_values_sql("card_transactions", PAYMENT_FEATURES, "txn_id, label")}
UNION ALL {_missing_values_sql("taxi_trips", COORDINATES, f"{_REQUEST_NON_DOUBLE_COLUMNS}, dropoff_datetime, trip_duration")}
UNION ALL {_missing_values_sql("trip_requests", COORDINATES, _REQUEST_NON_DOUBLE_COLUMNS)}
"""
