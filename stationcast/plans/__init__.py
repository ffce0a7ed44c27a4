"""Whole jobs over the network's stored tables.

A job is a function of a session and the folder that holds the tables, and returns a DataFrame. One
that also writes tables takes an `output_dir`; without it, it writes to a new shared folder.

Beside each module, `<module>_sql` states the same results in plain DuckDB SQL. The statements make
no attempt to scale. They are the second opinion that the tests hold the jobs against.
"""
