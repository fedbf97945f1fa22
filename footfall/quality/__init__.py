"""Data quality checks for deliveries, the archive, the company lists and the stored rollups."""
