"""I/O for input tables, date-partitioned and keyed tables, reports and scratch storage."""
