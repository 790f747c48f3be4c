"""quayline: port, trade, canal and road-route risk analytics on Apache Spark.

Cleaning jobs, quality reports, audit logs, rankings, distributions and statistical
tests over five logistics datasets, written as DataFrame transformations that Spark
plans, partitions and runs on a cluster.
"""

__version__ = "0.2.0"
