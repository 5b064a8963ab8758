"""Readers and writers for CSV exports and warehouse tables."""
