"""Runnable jobs: read the sources under a root, transform, write the lake.

Every job takes ``(spark, source_root)`` first. A job for one load date takes
``ref_date`` (ISO text or a date); left out, it reports on the latest load
date found in its driving source table.
"""
