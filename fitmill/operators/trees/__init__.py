"""Regression trees: the model, exact and binned training, tuning and scoring.

Trees are grown level by level, and all nodes of a level share the same passes over the data, as in
PLANET (Panda et al., VLDB 2009). Rows are never shuffled by node: each pass routes them through the
current tree, and only the best split of each node is collected. Rows with a non-finite label or
feature are ignored.
"""
