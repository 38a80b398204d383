"""Structured Streaming jobs that keep results current as landing files arrive."""
