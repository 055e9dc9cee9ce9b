"""Structured Streaming versions of the Bronze and Silver loads."""
