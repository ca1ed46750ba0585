"""Structured Streaming jobs over the rating change feed and the credits table."""
