"""Multi-step batch jobs that write tables: load, star build, refresh, publish and extract."""
