"""Batch pipelines, with one package per subject area.

In each package, the topic modules define DataFrame transformations, ``jobs`` connects them to a data
folder, and ``sql/`` holds a DuckDB reference query for each job that the tests compare against.
"""
