"""Read and write model tables, which hold one row per named model.

Models are embedded in scoring plans as literals, so tables are collected to the driver subject to
a size limit. To score with a subset of a larger registry, filter it first.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import InputError, OutputError, wrap_read_errors, wrap_write_errors
from fitmill.operators.logistic.model import LogisticModel
from fitmill.operators.trees.model import ROOT, Node, RegressionTree
from fitmill.runtime import (
    is_file,
    create_local_dataframe,
    path_exists,
    write_parquet_atomically,
)
from fitmill.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

MAX_LOGISTIC_MODELS = 10_000
MAX_TREE_NODES = 200_000


def load_logistic_models(
    table: DataFrame, features: Sequence[str]
) -> dict[str, LogisticModel]:
    """Load logistic models from rows of model_name, intercept and one weight per feature."""
    models = {}
    for row in _collect_at_most(table, MAX_LOGISTIC_MODELS, "logistic models"):
        if len(row.weights or ()) != len(features) or not all(
            map(_is_finite, [row.intercept, *row.weights])
        ):
            raise InputError(
                f"The model {row.model_name!r} needs an intercept and {len(features)} weights, all finite"
            )
        models[row.model_name] = LogisticModel(
            dict(zip(features, row.weights)), row.intercept
        )
    return models


def logistic_model_table(
    spark: SparkSession, models: Mapping[str, LogisticModel], features: Sequence[str]
) -> DataFrame:
    """Serialize models to the table format read by ``load_logistic_models``. Missing features get weight 0."""
    if extra_features := sorted(
        {name for model in models.values() for name in model.weights} - set(features)
    ):
        raise OutputError(
            f"The model table has no place for the weights of {extra_features}"
        )
    rows = (
        (name, model.intercept, model.weight_list(features))
        for name, model in models.items()
    )
    return create_local_dataframe(spark, rows, SCHEMAS["fraud_models"])


def load_trees(table: DataFrame, features: Sequence[str]) -> dict[str, RegressionTree]:
    """Load trees from rows of model_name and a node array. Raise if a tree cannot route every row to a leaf."""
    nodes = defaultdict(list)
    for row in _collect_at_most(
        table.select("model_name", F.inline_outer("nodes")),
        MAX_TREE_NODES,
        "tree nodes",
    ):
        nodes[row.model_name].append(
            Node(
                row.node_id,
                row.leaf_value,
                feature=row.feature,
                threshold=row.threshold,
            )
        )
    for name, tree_nodes in nodes.items():
        if error := next(_tree_validation_errors(tree_nodes, features), None):
            raise InputError(f"The tree {name!r} {error}")
    return {
        name: RegressionTree.of(features, tree_nodes)
        for name, tree_nodes in nodes.items()
    }


def tree_table(spark: SparkSession, trees: Mapping[str, RegressionTree]) -> DataFrame:
    """Serialize trees to the table format read by ``load_trees``."""

    def serialize_node(node: Node) -> tuple:
        return (
            node.node_id,
            node.feature,
            node.threshold,
            node.prediction if node.is_leaf else None,
        )

    rows = (
        (name, [serialize_node(node) for node in tree.nodes.values()])
        for name, tree in trees.items()
    )
    return create_local_dataframe(spark, rows, SCHEMAS["duration_trees"])


def store_models(models: DataFrame, path: str) -> None:
    """Upsert rows from ``tree_table`` or ``logistic_model_table`` into the table at ``path``, creating it if needed.

    Models with a matching name are replaced and all others are preserved. No file or folder is deleted:
    files with matching rows are each rewritten atomically, or a new file is added if there are no matches.
    """
    spark = models.sparkSession
    is_replaced = F.col("model_name").isin(
        [row.model_name for row in models.select("model_name").collect()]
    )
    with wrap_write_errors(path):
        files = (
            _files_to_rewrite(models, path, is_replaced)
            if path_exists(spark, path)
            else []
        )
        for index, file in enumerate(files):
            retained_df = spark.read.parquet(file).filter(~is_replaced.eqNullSafe(True))
            write_parquet_atomically(
                (
                    retained_df
                    if index
                    else retained_df.unionByName(models, allowMissingColumns=True)
                ),
                file,
            )
        if not files:
            write_parquet_atomically(
                models, f"{path}/models-{uuid.uuid4().hex}.parquet"
            )
    logger.info("Stored models in %s", path)


def read_stored_model(
    spark: SparkSession, path: str, table: str, name: str
) -> DataFrame:
    """Read the named model from ``path`` using the schema of ``table``. Raise unless exactly one row matches."""
    with wrap_read_errors(path):
        model_df = (
            spark.read.schema(SCHEMAS[table])
            .parquet(path)
            .filter(F.col("model_name") == name)
        )
        if (n_rows := model_df.count()) != 1:
            raise InputError(
                f"{path} holds {n_rows} models named {name!r}, and not one"
            )
    return model_df


def _files_to_rewrite(models: DataFrame, path: str, is_replaced: Column) -> list[str]:
    spark = models.sparkSession
    existing_df = spark.read.schema(models.schema).parquet(path)
    if existing_df.inputFiles() and not set(models.columns) <= set(
        spark.read.parquet(path).columns
    ):
        raise OutputError(
            f"Cannot write {path}: it is not a table with the columns {models.columns}"
        )
    if is_file(spark, path):
        return [path]
    return sorted(
        {
            unquote(row.file_path)
            for row in existing_df.filter(is_replaced)
            .select("_metadata.file_path")
            .collect()
        }
    )


def _tree_validation_errors(
    nodes: Sequence[Node], features: Collection[str]
) -> Iterator[str]:
    id_counts = Counter(node.node_id for node in nodes)
    child_ids = {
        2 * node.node_id + side
        for node in nodes
        if not node.is_leaf and node.node_id
        for side in (0, 1)
    }
    if id_counts != Counter(child_ids | {ROOT}) or min(id_counts) < ROOT:
        yield "must have node 1 and both children of every split, each once, and no other node"
    for node in nodes:
        if not node.is_leaf and node.feature not in features:
            yield f"splits on the unknown feature {node.feature!r}"
        required, unused = (
            (node.prediction, node.threshold)
            if node.is_leaf
            else (node.threshold, node.prediction)
        )
        if not _is_finite(required) or unused is not None:
            yield f"needs at node {node.node_id} either a feature and a finite threshold, or a finite leaf value"


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _collect_at_most(table: DataFrame, limit: int, description: str) -> list[Row]:
    rows = table.take(limit + 1)
    if len(rows) > limit:
        raise InputError(
            f"Cannot score with more than {limit} {description} at once; filter the model table"
        )
    return rows
