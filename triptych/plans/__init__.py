"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each query module has a matching ``*_sql`` module with reference implementations in DuckDB SQL, written for
clarity rather than speed. The tests compare the two.
"""
