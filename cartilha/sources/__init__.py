"""Readers and writers for input tables, CSV deliveries, date-partitioned snapshots and logs."""
