"""Configuration options for a conversion run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from secweave.plans.target import FALLBACK_CLASS_LABEL


@dataclass(frozen=True)
class Options:
    """Settings that control a conversion run.

    run_time: the timestamp added to every mapped row; treated as UTC if it has no time zone.
    strict: fail on a value that cannot be cast or a cycle reachable from a hierarchy root.
    fill_unknown: map securities with an unknown class to the fallback instead of leaving nulls.
    fallback_label: the target class name for unmapped classes.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    strict: bool = False
    fill_unknown: bool = False
    fallback_label: str = FALLBACK_CLASS_LABEL

    @property
    def run_tag(self) -> str:
        """The tag applied to tables published by this run."""
        return f"{self.run_time:%Y%m%dT%H%M%S.%f}"
