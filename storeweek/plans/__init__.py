"""Runnable jobs over a folder of feed tables.

Each job takes the caller's session and the folder holding the feeds
(``sales_feed``, ``feature_feed``, ``store_master``, ``landed_objects``) and
returns a DataFrame; the caller decides when to run it and where to write it.
"""

from __future__ import annotations

import importlib

# Modules holding the jobs, in lookup order.
JOB_MODULES = (
    "storeweek.plans.report_jobs",
    "storeweek.plans.analysis_jobs",
    "storeweek.plans.quality_jobs",
    "storeweek.plans.delivery_jobs",
    "storeweek.plans.warehouse_jobs",
    "storeweek.plans.mart_jobs",
    "storeweek.plans.planning_jobs",
    "storeweek.plans.batch_jobs",
)


def job_by_name(name: str):
    """The job function called ``name`` in the job modules, or None."""
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError as err:
            if err.name == module_name:
                continue
            raise
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module_name:
            return fn
    return None
