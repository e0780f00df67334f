"""Batch jobs. Each is a function that takes ``(spark, input_dir)`` and returns a DataFrame.

Jobs that write output also accept an ``output_dir`` and return the data they wrote. If it is
omitted, they write to scratch space, giving a dry run with no persistent output.
"""
