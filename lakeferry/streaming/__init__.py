"""Structured Streaming versions of the flows, restartable from a checkpoint."""
