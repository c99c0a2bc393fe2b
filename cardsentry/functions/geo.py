"""Geographic column expressions: great-circle distance and region lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_REGION_BOXES, EARTH_RADIUS_KM, UNKNOWN_REGION

Box = tuple[int, str, float, float, float, float]

# A region table is configuration; refuse anything that is clearly not one.
MAX_REGION_BOXES = 1000


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``h`` above 1 (rounding, or coordinates out of range) is taken as 1. A null
    input gives null, never a half-globe distance.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def region_boxes(boxes_df: DataFrame | None) -> list[Box]:
    """Read a region table (priority, region, lat/lon bounds) into an ordered list.

    The table is a small fixed lookup; its size is checked before it is read.
    """
    if boxes_df is None:
        return list(DEFAULT_REGION_BOXES)
    rows = (
        boxes_df.select("priority", "region", "lat_min", "lat_max", "lon_min", "lon_max")
        .limit(MAX_REGION_BOXES + 1)
        .collect()
    )
    if len(rows) > MAX_REGION_BOXES:
        raise ValueError(f"region table has more than {MAX_REGION_BOXES} rows")
    return sorted(
        (
            (int(r.priority), r.region, r.lat_min, r.lat_max, r.lon_min, r.lon_max)
            for r in rows
        ),
        key=lambda b: b[0],
    )


def region_of(lat: Column, lon: Column, boxes: Sequence[Box] | None = None) -> Column:
    """Name of the first box (by priority) holding the point, else ``UNKNOWN``."""
    boxes = list(DEFAULT_REGION_BOXES) if boxes is None else list(boxes)
    expr = None
    for _, name, lat_min, lat_max, lon_min, lon_max in sorted(boxes, key=lambda b: b[0]):
        cond = lat.between(F.lit(lat_min), F.lit(lat_max)) & lon.between(
            F.lit(lon_min), F.lit(lon_max)
        )
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(UNKNOWN_REGION)
    return expr.otherwise(F.lit(UNKNOWN_REGION))


def box_of(name: Column, boxes: Sequence[Box], part: int) -> Column:
    """One bound of the named region's box (part 2..5 = lat_min, lat_max, lon_min, lon_max)."""
    expr = None
    for box in boxes:
        cond = name == F.lit(box[1])
        expr = F.when(cond, F.lit(box[part])) if expr is None else expr.when(cond, F.lit(box[part]))
    return expr if expr is not None else F.lit(None).cast("double")
