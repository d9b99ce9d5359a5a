"""Generic DataFrame operators: merges, keep-latest, top-k per group and graph components."""

from mercalake.operators.latest import keep_max
from mercalake.operators.topk import rank_within, top_k_per_group

__all__ = [
     "keep_max",
    "rank_within", "top_k_per_group",
]
