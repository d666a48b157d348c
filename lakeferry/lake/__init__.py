"""Data lake directory layout, file formats, tables and run log."""
