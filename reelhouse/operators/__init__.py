"""DataFrame transformations shared by jobs and reports.

Data can be heavily skewed towards one channel, video or run, so operators use a plain window only
when the partition size is bounded by the date range or by a check of the key's row count.
"""
