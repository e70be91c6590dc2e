"""The standing queries: plans, jobs and streams bound to the tables of a warehouse folder.

Each is a function of a session and that folder, with the usual arguments as keyword defaults. One that
writes takes an `output` folder, and otherwise makes a new one in the cluster's shared folder.

Where plain SQL can say what a query returns, a constant of the same name plus `_SQL` follows it. These
statements are in DuckDB's dialect, and the tests hold each query to its statement.
"""
