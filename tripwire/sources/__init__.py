"""Readers and writers: tables, message topics, landed CSV lines and outputs."""
