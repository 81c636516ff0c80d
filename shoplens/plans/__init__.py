"""Batch jobs: each reads the raw tables under a folder and returns a DataFrame.

``shoplens.plans.catalog.JOBS`` lists every job by name.
"""
