"""Sinks that commit atomically, so readers never see partial output.

Data is written to a draft folder and then renamed into place, so the file system must support
atomic folder renames, as Spark's streaming checkpoints also require. Published data is never deleted.
"""
