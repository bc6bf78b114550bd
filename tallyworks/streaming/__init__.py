"""Streaming jobs that incrementally update a stored result as files arrive.

Each job converges to the same result as its batch counterpart, regardless of row order, micro-batch boundaries or
restarts. Late data is never dropped, so there are no watermarks, and state is kept on disk.
"""
