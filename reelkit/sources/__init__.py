"""Data sources and sinks: raw files, landing tables, the warehouse and scratch storage."""
