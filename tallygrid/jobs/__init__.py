"""End-to-end jobs that validate parameters, read input, run operators and write results."""
