"""Readers and writers: raw tables, CSV landing files, partitioned stores."""
