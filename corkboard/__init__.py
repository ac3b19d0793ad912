"""Batch and stream processing of social posts on Spark.

A post is three records that share one key: the post itself (``pin``), where and when it was made
(``geo``) and who uploaded it (``user``). The README describes the jobs and how to run them.
"""

__version__ = "0.1.0"
