"""Streaming jobs that process reports incrementally and checkpoint their progress between runs."""
