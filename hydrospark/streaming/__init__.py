"""Structured Streaming jobs that update stored tables incrementally.

Readings can arrive weeks late and must not be dropped, so watermarks cannot be used to evict state.
A state store would have to hold the full history, so these jobs keep it in tables instead. Each
micro-batch appends its rows or partial aggregates and reads only the affected days and stations.
"""
