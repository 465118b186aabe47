"""Batch jobs for log ingestion and table maintenance."""
