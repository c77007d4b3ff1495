"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job loads the typed tables it needs, applies the operators and returns the result
DataFrame (writing the next table snapshot where the job is a merge).
"""
