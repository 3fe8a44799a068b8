"""linkrank: link-graph analytics on Apache Spark.

Reads RDF triple dumps, samples and shards them by subject, builds a
de-duplicated directed link graph, ranks every page with damped iterative
link ranking, and summarises rankings and run records across runs.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and code-generates it.
"""

__version__ = "0.1.0"
