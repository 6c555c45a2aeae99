"""Batch jobs, grouped by subject.

Each job is a function that takes DataFrames and parameters. Most also have a ``(spark, data_dir)`` entry point that
runs the job on the standard tables with the settings in :mod:`skypass.plans.standard`.
"""
