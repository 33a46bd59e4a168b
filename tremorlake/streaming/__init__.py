"""The speed layer: Structured Streaming jobs over the event topic."""
