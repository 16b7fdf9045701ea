"""Jobs and queries for the four domains.

Functions taking ``(spark, data_dir)`` are queries over the Parquet tables in ``data_dir``. Any artifacts they
produce, such as models or reports, are written to ``output_dir`` or, by default, to a new directory under
``spark.checkpoint.dir``. Functions named ``run_*`` are end-to-end jobs from input files to output directories.
"""
