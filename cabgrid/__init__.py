"""cabgrid: a Spark-native analytics library for taxi trip records.

It reads raw trip files, removes implausible and repeated rides, attaches pickup
zones and hourly weather, and publishes a day-partitioned hourly zone mart with
rolling demand, daily leaderboards, data-quality reports, streaming loaders and
a few models.  Every step is a DataFrame-to-DataFrame function built from Spark
built-ins, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
