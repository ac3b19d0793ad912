"""Batch jobs over the landed topic files: cleaning, reporting, merging, validating and compacting."""
