"""Generic DataFrame operators: profiling, sampling, joins and metrics."""
