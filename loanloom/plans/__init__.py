"""Ready-to-run jobs: functions that take a Spark session and a directory of register tables.

A job that writes data takes an ``output`` directory and resumes from it when rerun. If none is
given, it writes to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with a reference implementation in DuckDB SQL, written
for clarity rather than scale. The tests compare each job's results against that reference.
"""
