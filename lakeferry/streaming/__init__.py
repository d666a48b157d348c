"""Structured Streaming jobs. Each resumes from its checkpoint and provides exactly-once semantics."""
