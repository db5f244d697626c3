"""Opening the warehouse that belongs to one landing folder.

Query jobs take the folder holding the landed extract tables. The warehouse built from it lives
under the cluster's shared checkpoint folder and is brought up to date (completed batches are
skipped) before a query reads it. Its location is derived from the landing folder alone, so every
application working on that folder resumes the same warehouse and applies only what landed since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from tillroll.plans.warehouse import Warehouse
from tillroll.session import file_state, shared_root
from tillroll.sources.extracts import LandedExtracts

#: Changes whenever what is stored, or how, changes: older warehouses are then left alone.
FORMAT = 4
_OPEN: dict[tuple[str, str], Warehouse] = {}
_SEEN: dict[tuple[str, str], tuple] = {}


def warehouse_location(spark: SparkSession, source_dir: str) -> str:
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tillroll/warehouse-{FORMAT}-{digest}"


def open_warehouse(spark: SparkSession, source_dir: str, refresh: bool = True) -> Warehouse:
    """The warehouse fed by ``source_dir``, refreshed with every landed batch.

    Its manifest is only read again after the manifest's files changed.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    wh = _OPEN.get(key)
    if wh is None:
        landed = LandedExtracts.in_folder(spark, source_dir)
        wh = Warehouse(spark, warehouse_location(spark, source_dir), landed)
        _OPEN[key] = wh
    if refresh:
        files = file_state(spark, wh.landed.paths["manifest"])
        if _SEEN.get(key) != files:
            wh.refresh()
            _SEEN[key] = files
    return wh
