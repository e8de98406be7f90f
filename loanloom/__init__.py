"""Loanloom: ingestion, validation and reporting for a home loan register with Spark."""

from loanloom.register import Register
from loanloom.session import build_session

__all__ = ["Register", "build_session"]
