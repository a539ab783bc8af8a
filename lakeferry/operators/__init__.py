"""DataFrame operators: projections, null defaults, joins, aggregation, merges."""
