"""The run context: one run id, one load date and one clock per nightly run."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Values every step of a run shares, fixed once when the run starts.

    ``started_at`` is UTC wall-clock time without zone, like the feeds.
    """

    load_date: dt.date
    run_id: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex[:12]}")
    started_at: dt.datetime = field(default_factory=_utc_now)

    @classmethod
    def for_date(cls, load_date: dt.date | str, run_id: str | None = None) -> "RunContext":
        if isinstance(load_date, str):
            load_date = dt.date.fromisoformat(load_date)
        if run_id is None:
            return cls(load_date=load_date)
        return cls(load_date=load_date, run_id=run_id)
