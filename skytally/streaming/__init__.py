"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a stream, a table directory and a checkpoint directory, and returns the started query.
Jobs resume from the checkpoint on restart, and replaying a batch is idempotent.
"""
