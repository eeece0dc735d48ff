"""Readers and writers: declared schemas, layer tables, snapshots, catalog and item stores."""
