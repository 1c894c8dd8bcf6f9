"""Data sources and sinks: the order system, stored tables, databases and scratch storage."""
