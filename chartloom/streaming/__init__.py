"""Structured Streaming jobs that keep stored tables up to date.

Documents can arrive months late and must not be dropped, so no watermarks are used. Each job
takes a streaming DataFrame and an output directory, and returns the started query.
"""
