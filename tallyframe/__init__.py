"""tallyframe: batch and streaming analytics over delimited landing text, on Spark.

The library reads raw landing tables (one row per delivered text line) or
folders of text files, turns them into typed tables with strict, documented
reading rules, and computes transaction, statistics, point, call, join and
frequent-itemset results as plain DataFrame -> DataFrame functions.
"""

__version__ = "0.1.0"
