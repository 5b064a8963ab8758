"""Incremental table updates and change tracking between full rebuilds."""
