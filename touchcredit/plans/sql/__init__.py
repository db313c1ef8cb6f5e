"""DuckDB statements that state what the attribution queries return.

Each ``<name>.sql`` is a plain, literal statement over the input tables
(registered as views under their table names). ``_common.sql`` holds the
shared definitions (conversions, the OR-join, one window per conversion,
credits, stitched rows, channel comparison) that every statement may use.
They serve as an independent check of the Spark plans.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and not f.startswith("_"))


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql")) as f:
        return "\n".join(line for line in f.read().splitlines() if not line.startswith("--")).strip()


def statement(name: str) -> str:
    """The complete DuckDB statement for ``name``, with shared definitions attached."""
    body = _read(name)
    for ref in re.findall(r"\{(\w+)\}", body):
        body = body.replace("{" + ref + "}", _read(ref))
    common = _read("_common")
    if body[:4].upper() == "WITH":
        return f"WITH {common},\n{body[4:].lstrip()}"
    return f"WITH {common}\n{body}"
