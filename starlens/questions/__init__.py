"""Short answers to the questions that come up between the regular reports.

Each takes a session and a source, like a report. The `*_sql` modules state the same answers in
plain DuckDB SQL for the tests.
"""
