"""End-to-end jobs that read inputs, apply operators and write results. Each is safe to rerun after a failure."""
