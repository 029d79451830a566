"""Batch reads of queues and the live-broker data source."""
