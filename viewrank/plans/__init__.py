"""Batch jobs, grouped by subject area.

Each module contains DataFrame transformations and entry points. Entry points take
`(spark, data_dir)`, read the input tables from that directory and return the job's result.
Those that write also take an `output_dir`, which defaults to a new directory in shared scratch space.
"""
