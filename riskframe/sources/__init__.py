"""Sources and sinks: table folders, the spreadsheet export, workbooks and report output."""

from riskframe.sources.order_sheet import load_order_sheet
from riskframe.sources.tables import read_table

__all__ = ["load_order_sheet", "read_table"]
