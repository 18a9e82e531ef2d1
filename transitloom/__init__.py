"""Spark jobs that turn many GTFS feeds into national public-transport tables."""

import sys

from pyspark import cloudpickle

from transitloom.model import Feeds
from transitloom.plans.audit import audit_run
from transitloom.plans.backfill import backfill_runs
from transitloom.plans.daily_run import run_daily
from transitloom.plans.resource_list import build_network_report, generate_resource_list
from transitloom.session import build_session

__all__ = [
    "Feeds",
    "audit_run",
    "backfill_runs",
    "build_network_report",
    "build_session",
    "generate_resource_list",
    "run_daily",
]
__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
