"""Reusable table operators built from DataFrame primitives."""

from ledgerlens.operators.aggregates import count_by, exact_mean, exact_sum, mean_by, sum_by
from ledgerlens.operators.filters import (
    before_cutoff, drop_header, drop_unparsed, filter_category, filter_field_count, from_cutoff,
    keep_nonzero, keep_positive, nonzero_totals,
)
from ledgerlens.operators.ranking import sort_desc, top_k, top_k_per_group
from ledgerlens.operators.latest import latest_row, latest_value, one_row_per_key

__all__ = [
    "exact_mean", "exact_sum", "count_by", "sum_by", "mean_by", "top_k", "top_k_per_group",
    "sort_desc", "before_cutoff", "from_cutoff", "keep_positive", "keep_nonzero",
    "filter_category", "drop_unparsed", "drop_header", "filter_field_count", "nonzero_totals",
    
    "latest_row", "latest_value", "one_row_per_key",
]
