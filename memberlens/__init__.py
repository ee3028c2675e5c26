"""memberlens: Spark-native analytics over member and birthday data.

Operators are lazy ``DataFrame -> DataFrame`` functions built from native
Spark expressions (:mod:`memberlens.operators`); sources and sinks read and
write catalog tables, text directories and file datasets
(:mod:`memberlens.sources`); plans assemble the enrichment chain and the
birthday reports (:mod:`memberlens.plans`); streaming jobs keep them current
while files land (:mod:`memberlens.streaming`).
"""

__version__ = "0.1.0"
