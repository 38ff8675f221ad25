"""Structured Streaming jobs over the review message topic.

The same transforms serve batch and stream: every function here that takes a
DataFrame accepts either, and the batch result over a table equals the final result of
streaming that table.
"""
