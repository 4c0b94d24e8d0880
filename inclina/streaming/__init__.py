"""Incremental table updates from incoming events."""
