"""Reusable DataFrame operators: top-1 per key, grouped measures, shares,
exact percentiles, streaks, size-checked dimension joins and graph walks."""

from flightmart.operators.frames import (
    MEASURE_ORDER,
    best_per_key,
    count_distinct_keys,
    join_dimension,
    key_counts,
    longest_streaks,
    measure_columns,
    nearest_rank_percentiles,
    performance_measures,
    share_within,
    with_rates,
)
from flightmart.operators.graph import connected_components, hops_from, pagerank, undirected_nodes

__all__ = [
    "MEASURE_ORDER",
    "best_per_key",
    "connected_components",
    "count_distinct_keys",
    "hops_from",
    "join_dimension",
    "key_counts",
    "longest_streaks",
    "measure_columns",
    "nearest_rank_percentiles",
    "pagerank",
    "performance_measures",
    "share_within",
    "undirected_nodes",
    "with_rates",
]
