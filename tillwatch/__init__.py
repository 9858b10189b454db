"""Card-transaction risk analytics on Spark: ingest, mask, score, model and report."""

from tillwatch.rules import Rules
from tillwatch.session import build_session
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.lake import Lake
from tillwatch.sources.warehouse import Warehouse

__all__ = ["Dataset", "Lake", "Rules", "Warehouse", "build_session"]
