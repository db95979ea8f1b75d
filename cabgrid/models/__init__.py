"""Models trained with Spark MLlib on features built by DataFrame jobs."""
