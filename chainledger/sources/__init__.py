"""Readers and writers: landed inputs and the lake's own tables."""
