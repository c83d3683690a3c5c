"""Readers and writers: raw shop tables, written marts and result exports."""
