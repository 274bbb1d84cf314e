"""Readers of the landed tables, the change log, snapshots and the capture catalog."""
