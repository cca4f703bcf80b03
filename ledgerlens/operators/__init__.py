"""Reusable DataFrame operators: rankings, bounded broadcasts, multiset
comparison, graph algorithms and sessionization."""
