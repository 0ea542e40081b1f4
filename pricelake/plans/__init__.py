"""Batch jobs that compose the operators, persist the results and write audit records."""
