"""Runnable plans: reporting tiers, marts, reports, checks and table jobs.

Functions named after a dataset take ``(spark, root, ...)`` where ``root`` is the
folder holding the input tables, and return a DataFrame.
"""
