"""Feature preparation and Spark ML model jobs."""
