"""Column-level helpers; each returns a Spark Column and stays JVM-side
except the Avro decoder, which runs in Arrow batches."""
