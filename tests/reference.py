"""Reference SQL: each report stated a second time, directly, as DuckDB SQL over the raw tables.

The files sit beside the report code (``ledgerline/plans/<report>.sql``). They are written in the plain form of the report's
definition (joins as written, distinct counts, no pre-aggregation), so comparing the Spark job with them checks
the rewrites made for scale. ``${as_of}`` and other ``${name}`` placeholders are filled in from arguments.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
import re

from ledgerline import plans

SQL_DIR = Path(plans.__file__).resolve().parent
AS_OF = dt.date(2024, 7, 15)


def reference_sql(name: str, as_of: dt.date | None = None, **params) -> str:
    """The reference SQL of one report with its parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    # ``${include:_part}`` pulls in a shared part (a file whose name starts with an underscore) as a subquery.
    pattern = r"\$\{include:(\w+)\}"
    while re.search(pattern, text):
        text = re.sub(pattern, lambda m: "(\n" + (SQL_DIR / f"{m.group(1)}.sql").read_text() + ")", text)
    values = {"as_of": (as_of or AS_OF).isoformat(), **{k: str(v) for k, v in params.items()}}
    return re.sub(r"\$\{(\w+)\}", lambda m: values[m.group(1)], text)
