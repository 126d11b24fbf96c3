"""Readers and writers: declared table schemas, landed feed pages, and the append-only table store."""
