"""Continuous versions of the jobs on Structured Streaming.

Position messages arrive as a stream in ingest order. A UTC day closes two
hours of event time after it ends; rows that arrive after their day closed are
late and ignored. Closed days are processed once with the batch operators and
appended to their output, so the final tables equal the batch jobs run over
the rows that were on time.
"""
