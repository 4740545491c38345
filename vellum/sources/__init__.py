"""Sources: landed intake tables, CSV and workbook exports, arrival notifications."""

from vellum.sources.intake import Intake, read_table

__all__ = ["Intake", "read_table"]
