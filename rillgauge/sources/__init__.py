"""Readers and writers for tables, delimited text, archives, workbooks, point layers and restartable outputs."""
