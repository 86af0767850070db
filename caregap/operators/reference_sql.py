"""Reference SQL (DuckDB dialect) that states what each query returns, for checking the Spark jobs.

Each ``<name>.sql`` file beside this module is one query over the raw tables registered as views under
their table names, at the default parameters. Files may include another file as a sub-query with
``{{other_name}}``, and use four text macros on plain column names:

* ``NA(col)``    -> NULL when the text is an NA token, else the text
* ``TRIM(col)``  -> the text without leading and trailing space, tab, CR and LF
* ``DATE(col)``  -> a date from trimmed ``YYYY-MM-DD`` text naming a real day, else NULL
* ``PCT(n, d)``  -> 100 * n / d rounded half up to one decimal (NULL when d is 0)
"""

from __future__ import annotations

import os
import re

from caregap.functions.columns import NA_TOKENS

HERE = os.path.dirname(__file__)

_NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"
_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _expand_macros(sql: str) -> str:
    sql = re.sub(r'\bNA\(("?\w+"?)\)', lambda m: f"(CASE WHEN {m[1]} IN {_NA_LIST} THEN NULL ELSE {m[1]} END)", sql)
    sql = re.sub(r'\bTRIM\(([\w."]+)\)', lambda m: f"trim({m[1]}, {_WS})", sql)
    sql = re.sub(r'\bDATE\(([\w."]+)\)', lambda m: (
        f"(CASE WHEN regexp_full_match(trim({m[1]}, {_WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(trim({m[1]}, {_WS}), '%Y-%m-%d') AS DATE) END)"), sql)
    sql = re.sub(r"\bPCT\(([^,()]+),\s*([^()]+?)\)", lambda m: (
        f"(CASE WHEN ({m[2]}) > 0 THEN CAST((2000 * CAST({m[1]} AS HUGEINT) + ({m[2]})) "
        f"// (2 * CAST({m[2]} AS HUGEINT)) AS DOUBLE) / 10 END)"), sql)
    return sql


def load(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The SQL text of ``name`` with includes and macros expanded."""
    if name in _seen:
        raise ValueError(f"circular include {name}")
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        sql = f.read().strip().rstrip(";")
    sql = re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + load(m[1], _seen + (name,)) + ")", sql)
    return _expand_macros(sql)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and not f.startswith("_"))


def reference_queries() -> dict[str, str]:
    """Every query with reference SQL, keyed by query name."""
    return {name: load(name) for name in available()}
