"""End-to-end jobs over a folder of input tables.

Each module exposes DataFrame-to-DataFrame functions, ``*_query(spark, folder)``
functions that read the named tables from a folder and return a result, and
``run_*`` jobs that also write their outputs (quarantine, tables, text reports).
"""
