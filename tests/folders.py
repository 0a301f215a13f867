"""Helpers for deriving test data directories and querying them with DuckDB."""

import duckdb
import pandas as pd

from fitmill.sources.tables import SCHEMAS, table_path

MODEL_TABLES = ("fraud_models", "duration_trees")

# Synthetic test data: add skew by duplicating one row until its copies make up a third of the table,
# and add malformed rows that rarely occur in the source tables.
_DIRTY_TRIPS_SQL = """
    SELECT * FROM {table}
    UNION ALL SELECT * EXCLUDE (copy_no) FROM (
        SELECT *, unnest(range((SELECT count(*) // 2 FROM {table}))) AS copy_no FROM (FROM {table} LIMIT 1 OFFSET 20)
    )
    UNION ALL (SELECT * REPLACE (NULL AS fleet_id) FROM {table} LIMIT 40)
    UNION ALL (SELECT * REPLACE ('' AS id, '' AS meter_flag) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE (' #"a,\\"" é再\\' AS id) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE ('id' AS id, TIMESTAMP '2024-03-10 02:30:00' AS pickup_datetime) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE (NULL AS pickup_datetime) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE (NULL AS passenger_count) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE ('inf'::DOUBLE AS pickup_latitude) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE ('-inf'::DOUBLE AS dropoff_longitude, NULL AS pickup_longitude) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE ('nan'::DOUBLE AS dropoff_latitude) FROM {table} LIMIT 2)
    UNION ALL (SELECT * REPLACE (123456 AS fleet_id) FROM {table} LIMIT 1)
"""
_DIRTY_PAYMENTS_SQL = """
    SELECT * REPLACE (3 * row_number() OVER () - 50 AS txn_id) FROM (
        SELECT * FROM {table}
        UNION ALL SELECT * EXCLUDE (copy_no) FROM (
            SELECT *, unnest(range((SELECT count(*) // 2 FROM {table}))) AS copy_no FROM (FROM {table} LIMIT 1)
        )
        UNION ALL (SELECT * REPLACE (1 AS label) FROM {table} ORDER BY v28 LIMIT 60)
        UNION ALL (SELECT * REPLACE (2 AS label) FROM {table} LIMIT 2)
        UNION ALL (SELECT * REPLACE (NULL AS label, 20000 AS amount) FROM {table} LIMIT 2)
        UNION ALL (SELECT * REPLACE ('inf'::DOUBLE AS amount) FROM {table} LIMIT 2)
        UNION ALL (SELECT * REPLACE ('nan'::DOUBLE AS v7, NULL AS time_sec) FROM {table} LIMIT 2)
        UNION ALL (SELECT * REPLACE (-1 AS time_sec) FROM {table} LIMIT 2)
    )
"""
_DIRTY_LINES_SQL = """
    SELECT * FROM {table}
    UNION ALL SELECT 1000000 + 2 * unnest(range((SELECT count(*) // 2 FROM {table}))), file_name, line_text
    FROM (FROM {table} LIMIT 1 OFFSET 5)
    UNION ALL (SELECT 2000000 + line_id, 'Late.csv ', line_text FROM {table} LIMIT 3)
    UNION ALL (SELECT 3000000 + line_id, 'cut.csv', line_text[:5 * line_id] FROM {table} LIMIT 45)
    UNION ALL (SELECT 4000000 + line_id, 'quoted.csv', '"' || line_text FROM {table} LIMIT 3)
    UNION ALL (SELECT 5000000 + line_id, 'huge.csv', line_text || 'e999' FROM {table} LIMIT 9)
    ORDER BY line_id DESC
"""
_DIRTY_SQL_BY_TABLE = {
    "taxi_trips": _DIRTY_TRIPS_SQL,
    "trip_requests": _DIRTY_TRIPS_SQL,
    "card_transactions": _DIRTY_PAYMENTS_SQL,
    "trip_lines": _DIRTY_LINES_SQL,
    "request_lines": _DIRTY_LINES_SQL,
    "card_lines": _DIRTY_LINES_SQL,
    **dict.fromkeys(
        MODEL_TABLES,
        "SELECT * REPLACE ('_''a/b=1 %' || model_name AS model_name) FROM {table}",
    ),
}


def connect(data_dir):
    """Return a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
        )
    return connection


def run_sql(data_dir, sql) -> pd.DataFrame:
    """Run a DuckDB query against a data directory and return the result."""
    result = connect(data_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def write_folder(source_dir, target_dir, sql_by_table):
    """Write each table's query result to ``target_dir``. Tables without a query are copied unchanged."""
    connection = connect(source_dir)
    for table in SCHEMAS:
        sql = sql_by_table.get(table, "SELECT * FROM {table}").format(table=table)
        connection.execute(
            f"COPY ({sql}) TO '{table_path(target_dir, table)}' (FORMAT parquet)"
        )
    return str(target_dir)


def write_dirty_folder(source_dir, target_dir):
    return write_folder(source_dir, target_dir, _DIRTY_SQL_BY_TABLE)


def write_empty_folder(source_dir, target_dir):
    """Write a data directory in which all tables except the model tables are empty."""
    data_tables = [table for table in SCHEMAS if table not in MODEL_TABLES]
    return write_folder(
        source_dir,
        target_dir,
        dict.fromkeys(data_tables, "SELECT * FROM {table} WHERE false"),
    )
