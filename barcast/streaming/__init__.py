"""Structured Streaming jobs that tolerate restarts, duplicate deliveries and late corrections."""
