"""Structured Streaming jobs over landed files, restartable from their checkpoints."""
