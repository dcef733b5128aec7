"""Queries and jobs over the landing tables, one function per question.

Every public query takes ``(spark, tables_dir)`` -- the folder holding the
landing tables as ``<name>.parquet`` -- and returns a lazy DataFrame.  The
DataFrame-level building blocks they share are exported alongside, so a job can
feed them from other sources (raw landed files, streams, staged folders).
"""
