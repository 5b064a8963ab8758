"""The star layer: dimensions, per-order rollups, facts and bridges, derived from the base layer."""
