"""Independent DuckDB reference queries for the single-pass jobs and the three basic fits, over the same tables.

Each ``.sql`` file contains one query, which may reference the shared CTEs listed in ``_INPUTS``.
"""

from __future__ import annotations

import re
from importlib.resources import files

# In dependency order: each CTE may reference the ones before it.
_INPUTS = (
    "sound_points",
    "sound_holdout",
    "sound_models",
    "point_margins",
    "holdout_margins",
    "scored_requests",
    "sparse_entries",
    "shard_models",
    "judged_lines",
)


def build_query(name: str) -> str:
    """Return the named query, prefixed with the shared CTEs it depends on."""
    query, ctes = _read_sql(name), []
    for cte_name in reversed(_INPUTS):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{cte_name} AS (\n{_read_sql(cte_name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
