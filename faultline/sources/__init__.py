"""Readers and writers: raw git tables, the history store and the exports."""
