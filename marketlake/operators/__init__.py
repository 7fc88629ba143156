"""DataFrame -> DataFrame operators: aggregates, indicators, records, history rules, joins, strategies."""
