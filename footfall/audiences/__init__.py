"""Relationships between companies, based on shared visitors and visit timing."""
