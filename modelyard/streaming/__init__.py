"""Structured Streaming jobs that incrementally update predictions and metrics as files arrive."""
