"""Structured Streaming jobs that keep ledger, revenue and video counters current as records arrive."""
