"""Reference SQL of the deterministic jobs, for checking them with another engine.

Each ``operators/sql/<name>.sql`` file states in plain SQL (DuckDB dialect) what a
job returns, over views named after the delivered tables. ``{{clean_panel}}``
inside a file stands for the shared clean-panel query.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "panelworks.operators.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load(name: str) -> str:
    """The SQL text of one job, with shared parts expanded."""
    text = _read(name)
    if "{{clean_panel}}" in text:
        text = text.replace("{{clean_panel}}", _strip_comments(_read("clean_panel")))
    return text


def available() -> list[str]:
    files = resources.files(_PACKAGE).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "clean_panel.sql")
