"""Every job and analysis as a function of a session and a data folder.

The folder is only read. Jobs that store something do so in the application's scratch folder, and
jobs that change a table work on a copy of it. Jobs that take files, a stream or a database get the
folder's own rows in that form.

Where a result can be stated exactly, a constant beside the function states it in DuckDB's SQL.
The library never runs that SQL; the tests compare the two.
"""
