"""Batch jobs: the bronze, silver and gold layers, quality checks, metrics and alarms."""
