"""Structured Streaming jobs that incrementally update stored results.

Each job takes a streaming DataFrame, e.g. from ``runner.read_input_stream``, and a ``target``
directory for its outputs and checkpoint. By default it processes all available data and returns
the stored result; with a trigger interval in ``every`` (such as ``"1 minute"``) it keeps running.
When restarted with the same target, it resumes without losing or duplicating rows.

No job uses a watermark: sales can arrive months late, and none may be dropped.
"""
