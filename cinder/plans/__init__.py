"""Named jobs: each takes ``(spark, tables_dir)``, reads the raw tables it needs and returns a DataFrame.

:data:`JOBS` lists every job by name for the command line (``python -m cinder``).
"""

from __future__ import annotations

from collections.abc import Callable


def _takes_tables(fn: Callable) -> bool:
    import inspect
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "tables_dir"]
