"""Data sources: Parquet tables, landed files, ZIP archives and CSV with unknown headers.

Files are represented as rows of ``file_path``, ``landed_at`` and ``file_bytes``, whether they were scanned
from a folder or stored in a table.
"""
