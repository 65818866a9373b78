"""panelworks: analytics over an area x year panel of household counts, on Spark.

The library validates a delivered panel and keeps the latest delivery per area and
year, derives shares, enriches the panel with approved external tables behind key,
file and match-rate checks, and computes rankings, trends, rank movement, clusters,
anomalies, nearest peers and driver importance, together with dated checkpoints
mined from report pages, the dataset-approval registry and run provenance.

Every operator is a function from DataFrame(s) to DataFrame built on Spark SQL,
windows and aggregations; Python runs inside tasks only where Spark has no
built-in equivalent (LOWESS, isolation trees, zip members, small model solves).
"""

__version__ = "0.1.0"
