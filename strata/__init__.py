"""strata: batch analytics jobs on Spark for text corpora, web logs, sales
records, keyed tables and wide-column cell tables.

Every job is a plain function from DataFrames (or a SparkSession plus paths)
to a DataFrame, built from Spark's own column expressions so that Catalyst
can prune, push down and plan it.  Layout:

- ``functions``: column expressions shared by the jobs (tokenising, record
  parsing, row-key encoding).
- ``sources``: readers and writers at the edges (Parquet tables, text,
  small files, JDBC).
- ``operators``: the reusable transforms (aggregates, joins, ordering,
  cell-table and keyed-table operations).
- ``plans``: complete jobs, one per data product, wired to table folders.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
