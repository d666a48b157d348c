"""Utilities for directories, marker files and metadata records on any Hadoop-compatible file system."""
