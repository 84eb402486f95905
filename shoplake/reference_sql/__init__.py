"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file computes one query directly from the landed tables, registered as views under
their own names, and is used by the tests to check the Spark jobs. Files starting with
``WITH {layers}`` share the layer tables defined in ``layers.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with the shared layer tables filled in."""
    layers = (_HERE / "layers.sql").read_text()
    layers = "\n".join(line for line in layers.splitlines() if not line.startswith("--"))
    return (_HERE / f"{name}.sql").read_text().replace("{layers}", layers)


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {
        p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "layers"
    }
