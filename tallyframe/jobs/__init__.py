"""End-to-end jobs.

Every job takes ``(spark, data_dir)`` plus optional parameters, reads the raw tables
``<data_dir>/<table>.parquet``, computes its result, writes the outputs the job is
defined to write, and returns the result as a DataFrame.  Where a job writes its result,
the returned DataFrame is read back from what was written, so the output files are the
single source of truth and the work is not computed twice.

Outputs go to ``out_dir`` when given, else to a new folder under the session's work root
(see :func:`tallyframe.session.fresh_dir`).
"""
