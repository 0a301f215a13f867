"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fitmill.llm.tables import SCHEMAS
from fitmill.runtime import create_local_dataframe
from fitmill.sources.tables import table_path

# Synthetic edge cases for tokenization, case conversion and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  Äpfel\u00a0und ÉCLAIR İ ΟΔΟΣ ﬁn\u2003再见 😀😀  ",
    "nul\x00byte \x1c\x85 e\u0301 \u0301x it's <|endoftext|> <s>",
    "a\r\nb\r\na\r\n\n\n a\na",
    "### $$$ <a> | & % * ###",
    "x" * 3000,
]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "text_key _text_key _result _runs _spans _findings _rest _leader _copy anchor key count label shares cutoffs "
    "kept document shard fingerprint root n_words score node size"
).split()


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) rows, reversed and repartitioned so input order is lost."""
    rows = [
        (doc_id, text, None, f"s{i % 3}", len(text) if text else None)
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, reversed(rows), SCHEMAS["documents"]
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_table_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
