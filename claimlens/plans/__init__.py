"""Jobs: each reads a data folder of source tables and returns a result DataFrame."""
