"""Every report and job as a function of a session and a dataset folder.

Reports read the dataset directly. Jobs, which write, run in a `Sandbox` made from it. The files in
``sql`` state the same results in plain DuckDB SQL, and the tests hold the two against each other.
"""
