"""Reference SQL of the queries that plain SQL can state exactly.

The ``.sql`` files beside this module are DuckDB queries over views named
``ad_impressions``, ``conversions`` and ``bid_requests``. They are
independent statements of what each query returns, used to test the
Spark plans. Queries whose bodies name the cleaned feeds or the enriched
relation are prefixed with the shared definitions in ``feeds_clean.sql``.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "feeds_clean"
_SHARED_NAMES = ("imp", "conv", "bids", "enriched", "price_fill")


def _read(name: str) -> str:
    return resources.files("adweave.plans.sql").joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = _read(name)
    tokens = set(body.replace("(", " ").replace(")", " ").replace(",", " ").split())
    if not tokens & set(_SHARED_NAMES):
        return body
    lines = body.splitlines()
    comments = []
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        comments.append(lines.pop(0))
    stripped = "\n".join(lines).lstrip()
    if stripped.upper().startswith("WITH"):
        # Continue the shared WITH list with the query's own definitions.
        head = "\n".join(comments)
        return head + "\n" + _read(_PREFIX).rstrip() + ",\n" + stripped[len("WITH"):]
    return _read(_PREFIX) + body


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    names = []
    for entry in resources.files("adweave.plans.sql").iterdir():
        if entry.name.endswith(".sql") and entry.name != f"{_PREFIX}.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)
