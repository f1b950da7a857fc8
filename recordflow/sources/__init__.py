"""Sources and sinks: record archives, entity tables, topics on files."""
