"""Domain-agnostic DataFrame operators: change processing, joins, ordering, merges and checks."""
