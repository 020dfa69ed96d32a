"""Streaming queries: the four layer streams, the change feed consumers and the live demand views."""
