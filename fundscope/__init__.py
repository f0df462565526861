"""fundscope: mutual-fund analytics on Apache Spark.

The package turns raw fund tables (scheme master, NAV history, published
performance, investor transactions, portfolio holdings, benchmark indices and
industry series) into cleaned tables, risk reports, investor analytics and
dashboard tables. Every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions, so Catalyst plans, prunes and distributes the
work.

Layout:
    functions/  column expressions (text parsing, labels, units)
    sources/    table schemas, catalog loading, output storage
    operators/  DataFrame-to-DataFrame operators grouped by subject
    plans/      ready-made reports and batch jobs over a folder of tables
    streaming/  Structured Streaming jobs over arriving rows
"""

__version__ = "0.1.0"
