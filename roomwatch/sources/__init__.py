"""Sources: broker records, rule files and stored tables."""
