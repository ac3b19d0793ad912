"""Analyses of the post history.

Most take a ``posts`` DataFrame with one row per key and the cleaned columns that the analysis needs.
It can come from the topic history, the stream tables or the wide table.
:mod:`corkboard.plans.queries` runs the analyses on a dataset directory.
"""
