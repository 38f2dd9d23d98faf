"""Readers and writers: project tables, raw JSON logs and the event lake."""
