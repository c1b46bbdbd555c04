"""End-to-end jobs: the user and team jobs, landing and daily batches, and table-level entry points."""
