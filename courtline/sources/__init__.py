"""Readers and writers: landed tables, stored HTML pages and dated outputs."""
