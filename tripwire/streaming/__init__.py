"""Structured Streaming jobs. Each writes through a checkpoint so that a
stopped query restarts where it left off, without losing or repeating rows."""
