"""tablegate: raw trip files to validated, analytics-ready tables on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (reads, stored
tables, run folders), ``operators`` (generic DataFrame operators),
``plans`` (the taxi-trip jobs) and ``streaming`` (the same layers as
Structured Streaming jobs).
"""
