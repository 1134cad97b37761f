"""Structured Streaming jobs over the live log."""

__all__ = []
