"""Tillhouse builds and validates a retail data warehouse on Spark, from raw sales feeds to a star schema."""

from tillhouse.plans.load import load_warehouse, refresh_layer, stage_feeds
from tillhouse.plans.run import StepFailed
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = [
    "StepFailed",
    "Warehouse",
    "build_session",
    "load_warehouse",
    "refresh_layer",
    "stage_feeds",
]
