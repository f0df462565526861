"""Table schemas, catalog loading and output storage."""

from fundscope.sources.catalog import TABLES, read_table, read_tables
from fundscope.sources.storage import OutputRun, output_root, publish, read_output

__all__ = ["OutputRun", "TABLES", "output_root", "publish", "read_output", "read_table", "read_tables"]
