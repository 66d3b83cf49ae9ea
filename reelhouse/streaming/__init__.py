"""Structured Streaming jobs that incrementally update tables as files and API responses arrive.

The jobs tolerate late, duplicate and out-of-order rows, and can be stopped at any time. The final
tables match the result of processing all input in a single batch.
"""
