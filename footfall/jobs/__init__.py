"""Batch jobs that build, load, update and publish the stored tables."""
