"""Predefined jobs that run on a directory of raw tables.

Most take ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table, and
return a DataFrame. Jobs that write tables also take an ``output_dir``, the location of a
:class:`stallwise.Warehouse`, which defaults to a new directory under ``spark.checkpoint.dir``.

``sql/`` contains a plain SQL reference implementation of each exact result. The tests compare the two.
"""
