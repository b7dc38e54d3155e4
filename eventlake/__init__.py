"""eventlake: a PySpark engine for ingesting and analysing keyed event streams.

Events arrive as keyed JSON records on a topic. eventlake decodes them, lands
them as date-partitioned JSON lines with replay-safe writes, sets aside
undecodable records and failed batches, cleans and compacts the raw zone into
Parquet incrementally, and reports throughput, lag, latency percentiles and
delivery health. Everything is expressed with DataFrames, Spark SQL
expressions and Structured Streaming.
"""

__version__ = "0.1.0"
