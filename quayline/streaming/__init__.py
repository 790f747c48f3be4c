"""Streaming versions of the cleaning jobs and running statistics."""
