"""Incremental loads driven by Structured Streaming over arriving log files."""
from starloom.streaming.users import start_users_stream

__all__ = ["start_users_stream"]
