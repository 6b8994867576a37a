"""Readers and writers: archived features, feed responses and the catalog table."""
