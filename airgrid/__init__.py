"""airgrid: Spark-native jobs for urban air-quality and road-traffic sensor data.

The library cleans sensor CSV feeds into one long measurement table, loads a
star schema with stable surrogate keys, pairs nearby sensors with a grid-based
radius join, flattens traffic-alert JSON snapshots, keeps versioned tables that
can be read as of an earlier write, and moves stream records into lake and
serving tables.  All work is expressed with DataFrame, SQL and Structured
Streaming operations so that Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
