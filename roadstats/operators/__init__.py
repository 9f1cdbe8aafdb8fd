"""Reusable DataFrame operators: counting and distinct attachment, rankings
and top-k, skew-safe joins, connected components and incrementally fed
tables."""
