"""Overlap join of axis-aligned boxes without pairing every box of a group.

Each box gets a level: the smallest grid whose cell side (``base * 2**level``)
is at least the box's larger side, so the box covers at most 2 x 2 cells of
its own grid.  A box is stored in those "home" cells and "probes" the cells
it covers on every coarser grid.  Two boxes that overlap share a cell on the
coarser of their two grids, where one is at home and the other probes, so
joining home cells to probe cells on (group keys, level, cell) yields every
overlapping pair, plus only near neighbours.  Of the cells that two boxes share,
only the one with the lowest column and row counts, so a pair is found once.  The
number of rows per box is at most 4 per level, and levels are counted from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_CELL = 64.0
# Cells are found for coordinates moved inside this range, which keeps overlapping boxes overlapping.
FARTHEST = 2.0**40


def _level(w: Column, h: Column, base: float) -> Column:
    side = F.greatest(w, h, F.lit(base))
    return F.greatest(F.lit(0), F.ceil(F.log2(side / F.lit(base)))).cast("int")


def with_levels(boxes: DataFrame, base: float = BASE_CELL) -> DataFrame:
    return boxes.withColumn("_level", _level(F.col("bx2") - F.col("bx1"), F.col("by2") - F.col("by1"), base))


def _cells(level: Column, base: float) -> Column:
    """(level, cx, cy) structs of the cells a box covers on grid ``level``."""
    side = F.lit(base) * F.pow(F.lit(2.0), level.cast("double"))
    x0, x1 = F.floor(F.col("bx1") / side), F.floor(F.col("bx2") / side)
    y0, y1 = F.floor(F.col("by1") / side), F.floor(F.col("by2") / side)
    xs = F.sequence(x0.try_cast("bigint"), x1.try_cast("bigint"))
    ys = F.sequence(y0.try_cast("bigint"), y1.try_cast("bigint"))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(
        level.alias("level"), cx.alias("cx"), cy.alias("cy"), (cx == x0).alias("first_x"), (cy == y0).alias("first_y")))))


def home_cells(boxes: DataFrame, base: float = BASE_CELL) -> DataFrame:
    return boxes.withColumn("_cell", F.explode(_cells(F.col("_level"), base)))


def probe_cells(boxes: DataFrame, max_level: int, base: float = BASE_CELL) -> DataFrame:
    levels = F.sequence(F.col("_level"), F.greatest(F.col("_level"), F.lit(max_level)))
    per_level = boxes.withColumn("_probe_level", F.explode(levels))
    return per_level.withColumn("_cell", F.explode(_cells(F.col("_probe_level"), base))).drop("_probe_level")


def overlap_candidates(left: DataFrame, right: DataFrame, keys: list[str], left_id: list[str], right_id: list[str],
                       base: float = BASE_CELL) -> DataFrame:
    """Distinct (left id, right id) pairs of boxes that share a grid cell.

    Both frames carry ``keys``, their id columns and the box as ``bx1, by1,
    bx2, by2`` with positive width and height.  Every overlapping pair is
    returned; some touching or nearby pairs are too (their IoU is 0).
    """
    box = [F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.col(c))).alias(c) for c in ("bx1", "by1", "bx2", "by2")]
    lf = with_levels(left.select(*keys, *left_id, *box), base)
    rf = with_levels(right.select(*keys, *right_id, *box), base)
    max_level = lf.agg(F.max("_level")).union(rf.agg(F.max("_level"))).agg(F.max("max(_level)")).collect()[0][0] or 0

    def side(name: str, ids: list[str], cells: DataFrame) -> DataFrame:
        return cells.select(*keys, *ids, F.col("_cell.level").alias("_l"), F.col("_cell.cx").alias("_cx"),
                            F.col("_cell.cy").alias("_cy"), F.col("_cell.first_x").alias(f"_{name}x"),
                            F.col("_cell.first_y").alias(f"_{name}y"), F.col("_level").alias(f"_{name}"))

    on = keys + ["_l", "_cx", "_cy"]
    # The lowest shared column is the first one of either box, and so is the lowest row.
    lowest = (F.col("_ax") | F.col("_bx")) & (F.col("_ay") | F.col("_by"))
    a = side("a", left_id, home_cells(lf, base)).join(side("b", right_id, probe_cells(rf, max_level, base)), on).where(lowest)
    b = side("a", left_id, probe_cells(lf, max_level, base)).join(side("b", right_id, home_cells(rf, base)), on).where(
        lowest & (F.col("_a") < F.col("_b")))
    return a.select(*keys, *left_id, *right_id).unionByName(b.select(*keys, *left_id, *right_id)).distinct()


def iou(ax1: Column, ay1: Column, ax2: Column, ay2: Column, bx1: Column, by1: Column, bx2: Column, by2: Column) -> Column:
    """Intersection over union; 0 when either box has no positive area."""
    iw = F.greatest(F.lit(0.0), F.least(ax2, bx2) - F.greatest(ax1, bx1))
    ih = F.greatest(F.lit(0.0), F.least(ay2, by2) - F.greatest(ay1, by1))
    inter = iw * ih
    area_a = (ax2 - ax1) * (ay2 - ay1)
    area_b = (bx2 - bx1) * (by2 - by1)
    valid = (ax2 > ax1) & (ay2 > ay1) & (bx2 > bx1) & (by2 > by1)
    return F.when(valid, F.coalesce(F.nanvl(F.try_divide(inter, area_a + area_b - inter), F.lit(0.0)), F.lit(0.0))).otherwise(F.lit(0.0))
