"""DataFrame steps: projections, filters, error policies, casts, joins,
lookups, grouped counts, top-k and bounded-memory summaries."""
