"""Structured Streaming jobs.

Each module has a ``*_writers`` function that builds the job's stream writers over a landing
directory where files arrive in order. The writers can be started with any trigger. The module's
``stream_*`` function replays a stored table through the same writers and returns the job's output.
"""
