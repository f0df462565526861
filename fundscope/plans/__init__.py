"""Ready-made reports and jobs over a folder of raw tables.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the ten raw tables, reads what it needs with
:func:`fundscope.sources.read_table` and returns a DataFrame. Constants named
``*_SQL`` state the same results in plain SQL over the raw tables registered
as views; the test suite runs them in DuckDB and compares.
"""
