"""Streaming jobs that incrementally update tables as files arrive in a directory.

Late data is always accepted, so there are no watermarks. Each stream produces the same table as the batch
job for the same input, regardless of micro-batch boundaries or restarts.
"""
