"""Readers and writers: stored tables, raw event lines, landing listings, archives."""
