"""Jobs that read source tables, run operators and write stored tables."""
