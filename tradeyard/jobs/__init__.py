"""Batch jobs, which read files or tables and write files, tables or database rows.

Every job is a function of a session and plain parameters. Those that take ``data_dir`` read the
back-office tables from that folder; if their output is not named, they write to a fresh folder in
shared storage under a fresh table name, and they return what they wrote.
"""
