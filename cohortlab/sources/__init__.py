"""Schemas, readers, snapshots and sinks."""
