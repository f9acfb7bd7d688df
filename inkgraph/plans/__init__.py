"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir, ...)``, reads the tables it needs from
``tables_dir`` and returns its result as a DataFrame; jobs that publish text
output also take an output folder and a save mode.
"""
