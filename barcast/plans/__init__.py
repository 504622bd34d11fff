"""Predefined queries over a folder of source tables.

Each takes ``(spark, sf_dir)``, where ``sf_dir`` holds the tables of ``barcast.sources.tables``,
and returns a DataFrame. Queries write any output to a new folder under
``spark.checkpoint.dir``; call the underlying job directly to choose the output path.
"""
