"""linkrank: wiki link extraction and damped link ranking on Apache Spark.

Reads wiki XML dumps (or adjacency and saved rank-state files), extracts and
normalises the links between pages, removes repeated, self-referring and
broken links, and ranks every page with a damped, iterative link-importance
algorithm. Every step is a DataFrame operator built from Spark's built-in
expressions, joins and aggregations.
"""

__version__ = "0.1.0"
