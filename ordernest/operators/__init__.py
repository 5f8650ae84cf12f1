"""Table operators: joins, projections, filters and schema conformance."""

from ordernest.operators.conform import conform_schema
from ordernest.operators.joins import (
    aggregate_by_key,
    bounded_broadcast,
    cogroup,
    fits_broadcast,
    first_per_key,
    left_join_first,
    lookup_join,
    nest_join,
)
from ordernest.operators.projections import filter_key_since, filter_since, project_rename, rebalance

__all__ = [
    "aggregate_by_key", "bounded_broadcast", "cogroup", "conform_schema", "filter_key_since", "filter_since", "first_per_key",
    "fits_broadcast",
    "left_join_first", "lookup_join", "nest_join", "project_rename", "rebalance",
]
