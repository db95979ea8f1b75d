"""End-to-end jobs and the per-query entry points over a dataset folder."""
