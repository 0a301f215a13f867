"""Prepare text corpora for language model training: extract, filter, deduplicate, tokenize and shard.

The operators take documents as a DataFrame with ``doc_id bigint`` and ``text string``. Unless documented
otherwise, null text is treated as an empty string, duplicate rows are preserved, and an output column
replaces an input column of the same name.
"""
