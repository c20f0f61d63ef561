"""Named jobs: each takes (spark, root) and returns the job's DataFrame.

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``).
Jobs that store results write below :func:`matchframe.plans.storage.work_root`.
"""
