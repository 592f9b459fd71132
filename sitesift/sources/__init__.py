"""Readers and writers: input tables, versioned stores, record files and the domain report."""
