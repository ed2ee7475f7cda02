"""The jobs and reports, one module per subject.

Each report has a DataFrame-level function (inputs in, result out, used by the
tests with small hand-made rows) and a ``run_<name>(spark, tables_dir)``
entry point that reads the stored input tables from ``tables_dir``.  Where a
report's result can be stated in plain SQL, the module carries that SQL as a
``*_SQL`` constant; the tests run it in DuckDB over the same tables and compare.
"""
