"""Structured Streaming jobs that keep the audit's per-day results current as logs arrive."""
