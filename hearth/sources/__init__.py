"""Scans of the stored tables and feed files, and versioned publishing of new table states."""
