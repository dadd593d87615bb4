"""Readers and writers: the raw order feed, stored tables and exports."""
