"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the input tables from
that folder and returns a DataFrame; jobs that write tables put them under the
session's shared checkpoint folder."""
