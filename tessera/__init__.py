"""tessera: star-schema modelling, table maintenance, reporting and data-quality
jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- typed readers for the raw inputs (Parquet tables, JSON trees,
  delimited text, gzip parts, file listings, JDBC).
* ``functions`` -- column expressions (epoch and calendar arithmetic, keys,
  text helpers) that stay inside whole-stage code generation.
* ``operators`` -- reusable relational building blocks: top-k, skew-safe
  running counts, upserts, dense surrogate keys, table writers, checks.
* ``plans``     -- the jobs and reports themselves, one module per subject.
* ``streaming`` -- incremental (file-stream) variants of the batch loads.
"""

__version__ = "0.1.0"
