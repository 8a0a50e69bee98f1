"""Structured Streaming jobs. Each resumes from its checkpoint and stores its results exactly once."""
