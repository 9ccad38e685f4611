"""Writers for result tables, export files and the dashboard database."""
