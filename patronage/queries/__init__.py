"""Predefined queries over the retail group's tables, each a function of ``(spark, data_dir)``.

These functions only select tables, windows and directories, and delegate the work to the rest of the library. Queries
that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it. Each module
has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
