"""Readers and writers: the typed export, stored tables, year partitions, JDBC."""
