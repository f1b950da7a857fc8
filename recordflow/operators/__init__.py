"""DataFrame-to-DataFrame operators over record frames."""
