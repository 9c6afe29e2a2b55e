"""Reference SQL of the jobs, one ``<query>.sql`` file each.

Each statement restates what a job returns in plain SQL over the input
tables (as views named after them); tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
