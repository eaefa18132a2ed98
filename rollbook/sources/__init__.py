"""Data sources and sinks: input tables, workbook files and the warehouse."""
