"""Run identity: one ``as_of`` time and one run id shared by every step of a run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

# The fixed run time at which the standard reports are computed (UTC).
DEFAULT_AS_OF = datetime(2025, 7, 1, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """``as_of`` judges timeliness and stamps dimensions; ``run_id`` keys quarantine partitions."""

    as_of: datetime = DEFAULT_AS_OF
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
