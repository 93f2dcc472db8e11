"""Readers and writers for edge text, result text, tables and state snapshots."""
