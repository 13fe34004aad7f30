"""Jobs and reports exposed as ``(spark, data_dir) -> DataFrame`` functions over a snapshot.

A snapshot directory contains ``<table>.parquet`` for the six bronze tables, the previous catalog
extract (``prior_metadata``) and a landed CSV batch (``landing_records``). A bronze layer directory
also works. Snapshots are read-only: a query that publishes tables gets its own lakehouse in the
shared checkpoint directory. Dates are evaluated as of the timestamp in ``spark.assayer.asOf``.

A ``NAME_SQL`` constant next to a query holds the equivalent DuckDB SQL. It duplicates the rules and
keyword lists instead of importing them, so that tests can compare two independent implementations.
"""
