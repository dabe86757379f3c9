"""End-to-end jobs, and the batch queries that read whole tables."""
