"""fleetscope: infrastructure telemetry analytics on Apache Spark.

Usage reports, data validation and profiling, time-series features with
point-in-time retrieval, distributed model training and scoring, drift and
alert checks and scaling advice, all expressed as Spark DataFrame jobs over
CPU, memory, network and cost readings per service and cluster.
"""

__version__ = "0.1.0"
