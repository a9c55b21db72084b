"""Readers and writers: landing files, the Parquet lake and the warehouse's table folders."""
