"""Structured Streaming jobs over the change feed and sales.

Events can arrive a year late and must still be processed, so no stream uses a watermark. Results depend only on which
rows have arrived, not on their order or batching. A job restarted on the same output directory resumes from its checkpoint.
"""
