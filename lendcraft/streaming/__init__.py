"""Structured Streaming jobs over the application and servicing streams."""
