"""lakeshore: a Spark-native retail lake.

Lands marketplace source extracts as dated snapshots, types them into a raw
Parquet layer and builds curated sales reports from them. Every transform is a
plain DataFrame -> DataFrame function; the plans in ``lakeshore.plans`` read
sources, call the transforms and write the lake layers.
"""

__version__ = "0.1.0"
