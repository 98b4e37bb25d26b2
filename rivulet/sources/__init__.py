"""Typed sources and sinks: message topics, text lines, folders, JDBC, catalogs."""
