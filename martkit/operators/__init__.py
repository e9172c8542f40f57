"""Generic DataFrame operators: deduplication, joins, integrity, changes, documents, graphs."""
