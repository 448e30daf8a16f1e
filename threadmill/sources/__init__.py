"""I/O for input tables, output tables, ID lists, JSON files and page services."""
