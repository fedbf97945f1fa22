"""Footfall: measure public interest in companies from a filing archive's access logs."""

__version__ = "0.1.0"
