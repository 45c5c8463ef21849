"""Audience analytics for a video service, as PySpark jobs.

Dependencies between the layers run in one direction only:

* ``functions``: column expressions (JSON, URLs, text, schedules, templates).
* ``operators``: DataFrame transformations.
* ``sources``: readers, writers and the table store.
* ``plans`` and ``streaming``: the jobs, which read tables, apply operators and commit results.
"""

__version__ = "0.1.0"
