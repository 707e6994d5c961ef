"""Structured Streaming jobs that incrementally update tables from changes, reports, revisions and files."""

from normwright.streaming.edits import AssignmentState, DerivedUnits
from normwright.streaming.intake import WorkbookIntake
from normwright.streaming.progress import (
    DailyEarnedUnits,
    MaterialOverruns,
    ProgressAtNormInForce,
)

__all__ = [
    "AssignmentState",
    "DailyEarnedUnits",
    "DerivedUnits",
    "MaterialOverruns",
    "ProgressAtNormInForce",
    "WorkbookIntake",
]
