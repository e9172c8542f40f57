"""DuckDB SQL stating what each query returns, over the raw tables registered under
their own names.  Tests run the Spark job and this SQL on the same files and
compare the results as multisets."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

#: Common table expressions shared by the statements, spliced in where a file says so.
_PRELUDES = {}


def _prelude(name: str) -> str:
    if name not in _PRELUDES:
        _PRELUDES[name] = (_HERE / "common" / f"{name}.sql").read_text()
    return _PRELUDES[name]


def load(name: str) -> str:
    """The statement for ``name`` with its ``-- with: a, b`` preludes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if first.startswith("-- with:"):
        parts = [p.strip() for p in first[len("-- with:"):].split(",") if p.strip()]
        ctes = ",\n".join(_prelude(p) for p in parts)
        return f"WITH {ctes}\n{body}"
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
