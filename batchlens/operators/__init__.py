"""Relational building blocks over DataFrames: ordering, dedup, joins, k-means, sketches."""

from batchlens.operators.compute import with_columns_once
from batchlens.operators.joins import fits_in_rows, lookup_join
from batchlens.operators.latest import earliest_by, latest_by
from batchlens.operators.ordering import (
    cluster_and_sort,
    dense_rank_within,
    previous_in_key,
    row_number_in_key,
    secondary_sort,
    sort_by_measure,
    top_k,
    top_k_per_group,
)
from batchlens.operators.records import (
    filter_field_count,
    filter_sentinels,
    key_from_filename,
    labeled_features,
    parse_delimited,
    parse_fixed_width,
    parse_space_padded,
    tokenize,
)
from batchlens.operators.quarantine import first_failure, rejected_rows, valid_rows, write_with_quarantine
from batchlens.operators.sketches import distinct_estimate_per_group, quantiles

# Keeping the last record read for a key is ``latest_by``.
dedupe_last_wins = latest_by

__all__ = [
    "cluster_and_sort",
    "dedupe_last_wins",
    "filter_field_count",
    "filter_sentinels",
    "key_from_filename",
    "labeled_features",
    "parse_delimited",
    "parse_fixed_width",
    "parse_space_padded",
    "previous_in_key",
    "row_number_in_key",
    "tokenize",
    "with_columns_once",
    "dense_rank_within",
    "distinct_estimate_per_group",
    "earliest_by",
    "first_failure",
    "fits_in_rows",
    "latest_by",
    "lookup_join",
    "quantiles",
    "rejected_rows",
    "secondary_sort",
    "sort_by_measure",
    "top_k",
    "top_k_per_group",
    "valid_rows",
    "write_with_quarantine",
]
