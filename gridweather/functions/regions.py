"""Grid-region assignment by ordered, overlapping latitude/longitude boxes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


OTHER = "OTHER"


@dataclass(frozen=True)
class Box:
    priority: int
    region_code: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


class RegionBoxes:
    """The region boxes as a column expression.

    The box table is a small dimension (one row per grid region).  It is
    read once and compiled into a ``CASE WHEN``
    chain ordered by priority, so assignment runs inside whole-stage
    codegen with no join and no shuffle.
    """

    def __init__(self, boxes: list[Box]):
        self.boxes = sorted(boxes, key=lambda b: b.priority)

    @classmethod
    def from_df(cls, df: DataFrame) -> "RegionBoxes":
        rows = df.select(
            "priority", "region_code", "lat_min", "lat_max", "lon_min", "lon_max").collect()
        return cls([Box(*r) for r in rows])

    def _holds(self, box: Box, lat: Column, lon: Column) -> Column:
        return lat.between(F.lit(box.lat_min), F.lit(box.lat_max)) & lon.between(
            F.lit(box.lon_min), F.lit(box.lon_max)
        )

    def region(self, lat: Column, lon: Column) -> Column:
        """Region of the first box (lowest priority) holding the point.

        Bounds are closed; a point outside every box, or with a null
        coordinate, gets ``OTHER``.  Without boxes, so does every point.
        """
        if not self.boxes:
            return F.lit(OTHER)
        expr = None
        for b in self.boxes:
            inside = self._holds(b, lat, lon)
            expr = F.when(inside, F.lit(b.region_code)) if expr is None else expr.when(
                inside, F.lit(b.region_code)
            )
        return expr.otherwise(F.lit(OTHER))

    def envelope(self, lat: Column, lon: Column) -> Column:
        """True for points inside the bounding box of all boxes.

        Used as a pre-filter before ``region`` so that Parquet row groups
        outside every region are skipped at the scan.
        """
        if not self.boxes:
            return F.lit(False)
        return lat.between(
            F.lit(min(b.lat_min for b in self.boxes)), F.lit(max(b.lat_max for b in self.boxes))
        ) & lon.between(
            F.lit(min(b.lon_min for b in self.boxes)), F.lit(max(b.lon_max for b in self.boxes))
        )


@dataclass(frozen=True)
class DatedBox(Box):
    first_day: dt.date
    # first day on which the region's next box holds instead, if there is one
    until: dt.date | None


class DatedRegionBoxes(RegionBoxes):
    """Region boxes that changed over time; rows need their day in column ``date``.

    A box holds from its ``valid_from`` until the region's next box begins.  Of boxes of
    one region that begin on the same day, the one with the highest ``box_id`` counts.
    """

    @classmethod
    def from_df(cls, df: DataFrame) -> "DatedRegionBoxes":
        rows = df.select("box_id", "valid_from", "priority", "region_code", "lat_min", "lat_max",
                         "lon_min", "lon_max").orderBy("box_id").collect()
        counting = {(r["region_code"], r["valid_from"]): r for r in rows}
        boxes = []
        for r in sorted(counting.values(), key=lambda r: r["box_id"]):
            later = [day for code, day in counting if code == r["region_code"] and day > r["valid_from"]]
            boxes.append(DatedBox(*r[2:], r["valid_from"], min(later, default=None)))
        return cls(boxes)

    def _holds(self, box: DatedBox, lat: Column, lon: Column) -> Column:
        begun = super()._holds(box, lat, lon) & (F.col("date") >= F.lit(box.first_day))
        return begun if box.until is None else begun & (F.col("date") < F.lit(box.until))
