"""DuckDB statements of what the batch queries return, used to test them.

Each ``<query>.sql`` file is one SELECT over views named after the stored
tables (``ticks``, ``bus_events``, ``subscriptions``, ``strategies``).
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    found = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
