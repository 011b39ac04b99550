"""Structured Streaming jobs for the vitals and thresholds feeds.

Every job takes a streaming DataFrame in the feed layout (from a broker topic
or from files, see `riskpulse.sources.feeds`), writes durable output, and keeps
its progress in a checkpoint, so a restart resumes without losing or repeating
rows. `run_until_caught_up` drives a query over everything available and
stops, which is how bounded runs and tests use them.
"""
