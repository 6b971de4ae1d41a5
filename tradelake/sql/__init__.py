"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement reads the delivery tables as views named ``incoming_files``,
``file_headers`` and ``declaration_lines`` and computes one job's result by
brute force. The test suite runs them beside the Spark jobs and compares.
"""
