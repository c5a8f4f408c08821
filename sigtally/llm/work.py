"""Intermediate tables in the folder that the whole cluster shares."""

from sigtally.operators.tables import stored

__all__ = ["stored"]
