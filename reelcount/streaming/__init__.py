"""Structured Streaming versions of the catalog jobs.

Each job reads landing lines as a file stream, keeps its progress in a
checkpoint folder and writes results so that a restarted query neither loses
nor repeats a row. Jobs come in two forms: ``start_*`` returns the running
``StreamingQuery``; the plain form runs over everything available and returns
the result table.
"""
