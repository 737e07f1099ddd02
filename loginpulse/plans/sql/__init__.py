"""DuckDB SQL stating what some batch jobs return, for checking them.

Each ``<name>.sql`` file reads the topic tables and ``us_states`` as views of
those names and computes the same rows as the job of the same name in
:mod:`loginpulse.plans`, with an independent engine.  ``{history_logins}`` in a
file stands for the definitions in ``shared/history_logins.sql``.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
