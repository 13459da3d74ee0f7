"""Cutting lineage with tables in the shared work folder."""

from __future__ import annotations

from crewbooks.session import stored

__all__ = ["stored"]
