"""Batch jobs that apply operators and persist the results. All are safe to rerun."""
