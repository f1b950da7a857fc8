"""Named jobs.  Each takes a Spark session and the folder holding the
tables (``<root>/<table>.parquet``), runs over the whole tables, and
returns a DataFrame.  Jobs that publish or quarantine also write those
outputs, below ``out`` or a fresh folder under the checkpoint root."""
