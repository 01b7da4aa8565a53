"""Reference SQL for the built-in jobs, used to validate their results on another engine.

Each job's DuckDB query is stored in `<job>.sql` next to its module and reads views named after
the input tables. A `{{name}}` placeholder expands to the contents of `fragments/<name>.sql`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).with_name("fragments")


def statement_for(job: Callable) -> str | None:
    """Return a job's SQL with fragments expanded, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_fragments(path) if path.exists() else None


def _expand_fragments(path: Path) -> str:
    text = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_fragments(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        text,
    )
