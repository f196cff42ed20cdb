"""Intermediate results kept in the cluster's shared folder."""

from flightmart.sources import stored

__all__ = ["stored"]
