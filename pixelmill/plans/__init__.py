"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A job with an ``output`` parameter also writes tables under that directory. If no path is given, it uses
a new subdirectory of the cluster's shared checkpoint directory.
"""
