"""The jobs: each takes a session and an input folder and returns its result as a DataFrame.

A job that stores something also takes an output folder. Without one, it works in a new folder
under the cluster's shared checkpoint folder. Modules named ``*_sql`` state the same results in
plain DuckDB SQL; the tests hold the jobs to them.
"""
