"""Dashboard queries, served from stored rollups without scanning the raw logs."""
