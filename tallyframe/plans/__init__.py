"""Ready-made jobs: table-level results over a folder of landing tables, and
text-folder-in, report-out jobs."""
