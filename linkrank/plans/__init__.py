"""Whole jobs.  Each public job takes ``(spark, tables_dir)``, reads the input
tables from that folder and returns its result as a DataFrame; jobs that also save
files take an optional output folder and otherwise use a fresh folder under the
session's checkpoint folder."""
