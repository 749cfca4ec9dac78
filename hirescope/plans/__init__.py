"""Named datasets, each a function of a session and a folder of input tables.

The folder is never changed. A dataset that stands for a job runs that job on a scratch warehouse
and returns what it stored. Next to each module, a `*_sql` module states the same results as plain
DuckDB SQL, written in the most direct way; the tests compare the two.
"""
