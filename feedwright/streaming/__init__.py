"""Feeds and checks that are updated incrementally with Structured Streaming.

Each class stores its checkpoint and output in one directory. When restarted on that directory, it resumes without
data loss or duplicates. Watermarks are not used, because late rows must be included no matter how late they arrive.
"""
