"""Runnable jobs over a data folder.

Each job takes a session and a folder holding the tables as
``<folder>/<name>.parquet`` and returns a DataFrame; jobs that store layers write
them under the session's shared checkpoint folder and return what they stored.
"""
