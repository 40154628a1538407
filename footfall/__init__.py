"""Footfall: validate, store and analyse web event logs with PySpark."""

from footfall.session import configure, get_session
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store

__all__ = ["Dataset", "Store", "configure", "get_session"]
