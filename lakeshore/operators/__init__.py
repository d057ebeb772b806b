"""DataFrame -> DataFrame transforms. None of them reads or writes storage.

The few helpers that return plain values (quantile cut points) run small
aggregate jobs and bring back only those values, like
``DataFrame.approxQuantile``.
"""
