"""Structured Streaming jobs that apply snapshots and CRM requests as they arrive."""
