"""Structured Streaming jobs that incrementally update stored tables as extracts arrive.

Each ``start_*`` function takes raw streams, the static tables it needs and an output directory, and returns
the running query. With an ``interval``, the query runs indefinitely; without one, it processes the available
data and stops. Restarting with the same directory resumes from the checkpoint. Each job uses its own
snapshot of the static tables, so they can be replaced while it runs.

No watermarks are used, because rows can arrive weeks late and must still be counted.
"""
