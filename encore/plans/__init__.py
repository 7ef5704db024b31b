"""Whole reports over a folder of tables, one function (spark, data_dir) each."""
