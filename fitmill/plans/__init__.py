"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each module has a companion ``*_sql`` module with reference implementations of its deterministic
queries in plain DuckDB SQL, not designed to scale. The tests compare the results of the two.
"""
