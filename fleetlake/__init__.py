"""fleetlake: a vehicle-telemetry lake and star-schema warehouse on Apache Spark.

Raw JSON events land in a date-partitioned Parquet lake, are flattened into a
typed staging table, paired into registration sessions, and joined with
operating periods into three fact tables and three dimensions.  Everything is
expressed with DataFrame operations so Catalyst plans it and the work scales
out with the cluster.
"""

__version__ = "0.1.0"
