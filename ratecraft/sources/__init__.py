"""Readers and writers: input tables, text files, JSON reports and stored results."""
