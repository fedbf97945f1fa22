"""Readers and parsers for access logs, deliveries, company lists and the name lookup file."""
