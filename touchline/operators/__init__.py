"""Reusable DataFrame operators: ranking, club pairs and containment joins."""
from .keys import join_facts, only_keys, only_pairs, requested
from .ranking import best_per_group, global_rank, number_in_order, rank_within_groups, top_n

__all__ = ["best_per_group", "global_rank", "join_facts", "number_in_order", "only_keys", "only_pairs", "rank_within_groups", "requested", "top_n"]
