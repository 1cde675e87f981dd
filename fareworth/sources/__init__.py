"""Readers and writers: the booking tables, CSV customer tables, JDBC sources."""
