"""Structured Streaming jobs.

Each job is a function that takes the input streams and an output location and returns a
:class:`~corkboard.streaming.job.StreamJob`, which can run indefinitely or until the input is consumed.
:mod:`corkboard.streaming.queries` replays a dataset's recorded streams through these jobs.
"""
