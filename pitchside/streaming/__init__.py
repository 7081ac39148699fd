"""Structured Streaming upkeep of the match fact and standings."""
