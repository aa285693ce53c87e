"""Storage layer: table layouts, catalog tables and the run log."""
