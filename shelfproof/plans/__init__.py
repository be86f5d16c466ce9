"""Business logic, organized as one package per domain.

In each package, `jobs` reads an input folder and publishes tables, `queries` holds the named entry
points that take a session and an input folder, and the other modules contain DataFrame
transformations. The files in `sql` are independent DuckDB reference implementations; the tests
compare the two sets of results.
"""
