"""DataFrame transformations shared by the batch jobs, analyses and streaming jobs."""
