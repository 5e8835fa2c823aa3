"""Building blocks for joins, orderings, merges, history, summaries, surrogate keys and audits."""
