"""Data quality: constraint checks, base-to-star reconciliation, audits and profiling."""
