"""Structured Streaming jobs.

Late-arriving rows are always processed, so none of the jobs uses a watermark. State that would grow
unbounded on the executors, such as previously seen messages, is persisted in tables instead.
"""
