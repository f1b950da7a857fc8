"""recordflow: keyed record streams and their archives, processed with Spark.

The library is a set of plain DataFrame-to-DataFrame functions plus a few
job functions that read tables and write outputs.  Records use the column
layout of Spark's Kafka source, so the same code serves a live topic and a
Parquet archive of it:

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int,
    headers array<struct<key:string, value:binary>>

Subpackages:
    sources    reading archives, entity tables and the schema registry; sinks
    functions  Column-level helpers: text, strict JSON, framing, Avro
    operators  record transforms, counts, scans, positions and payload jobs
    plans      named jobs that read a table folder and return a DataFrame
    streaming  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
