"""Immunization and disease-surveillance analytics on Apache Spark."""

from herdlake.jobs.load import open_warehouse
from herdlake.plans.dashboard.slicers import Slice
from herdlake.plans.exploration.frames import open_frames
from herdlake.plans.star.model import open_star
from herdlake.session import build_session
from herdlake.sources.versions import VersionedFolder

__version__ = "0.2.0"
__all__ = [
    "Slice",
    "VersionedFolder",
    "build_session",
    "open_frames",
    "open_star",
    "open_warehouse",
]
