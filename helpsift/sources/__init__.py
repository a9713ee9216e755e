"""Readers, writers and scratch storage. Paths may refer to any Hadoop-compatible file system."""
