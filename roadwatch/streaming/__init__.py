"""Structured Streaming versions of the detector, notifier and archiver."""
