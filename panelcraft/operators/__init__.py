"""DataFrame -> DataFrame operators for panel data.

Each operator takes column names as arguments and returns a new DataFrame
without triggering work, unless its docstring says it checks a size first.
"""
