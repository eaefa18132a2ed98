"""Turns class enrollment reports into trend tables with Spark."""

from rollbook.functions.periods import YearWindow
from rollbook.plans.gold import Gold
from rollbook.plans.job import open_tables, retract_reports, run_job
from rollbook.sources.warehouse import Table, Warehouse

__all__ = [
    "Gold",
    "Table",
    "Warehouse",
    "YearWindow",
    "open_tables",
    "retract_reports",
    "run_job",
]
