"""equirank: bias-corrected rating analytics on Apache Spark.

Subpackages: ``sources`` (schemas, readers, sinks), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (the wired
pipeline, the whole job and one function per query) and ``streaming``
(Structured Streaming jobs).
"""

__version__ = "0.1.0"
