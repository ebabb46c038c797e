"""DataFrame operators: routing, first-wins storage, joins and report aggregates."""
