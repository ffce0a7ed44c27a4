"""Structured Streaming jobs.

Readings can arrive weeks late and must still be processed, so no job sets a watermark. Each job
keeps a small, fixed-size state per key, and its output is independent of input order and batching.
"""
