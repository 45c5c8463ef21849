"""DataFrame transformations. They take the current time as an argument and do not depend on storage paths.

Operators that choose their plan based on data size trigger Spark jobs eagerly when called.
"""
