"""Table sinks with atomic replace and append."""

__all__ = []
