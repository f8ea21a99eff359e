"""Profiles of raw label files and curated annotations.

All of these are hash aggregates with partial (map-side) aggregation, so a
hot image holding a large share of the lines only adds rows to one partial
aggregate per task, never a single huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detframe.operators.annotations import line_problem, with_image_id


def class_statistics(annotations: DataFrame) -> DataFrame:
    """Per class: objects, images containing the class, mean box area."""
    return annotations.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.count_distinct("image_id").alias("n_images"),
        F.avg("bbox_area").alias("mean_area"),
    )


def malformed_label_report(lines: DataFrame) -> DataFrame:
    """Label lines counted by the first problem found."""
    return line_problem(lines).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_path").alias("n_files"),
    )


def label_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per raw label file with its size in lines and characters."""
    distinct_lines = lines.groupBy("file_path", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))
    return with_image_id(distinct_lines).groupBy("file_path", "image_id").agg(
        F.sum("copies").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct_lines"),
        F.sum(F.length("value")).cast("bigint").alias("n_chars"),
        F.max("line_no").alias("max_line_no"),
    )


def duplicate_label_files(lines: DataFrame) -> DataFrame:
    """Images labelled by several files, or by a file ingested more than once.

    ``same_content`` holds when every file of the image carries the same set
    of (line_no, value) pairs: each file's distinct count then equals the
    image's distinct count.
    """
    tagged = with_image_id(lines)
    per_line = tagged.groupBy("image_id", "file_path", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))
    per_position = per_line.groupBy("image_id", "file_path", "line_no").agg(F.sum("copies").alias("at_position"))
    per_file = per_line.groupBy("image_id", "file_path").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
    ).join(
        per_position.groupBy("image_id", "file_path").agg(F.max("at_position").alias("max_at_position")),
        ["image_id", "file_path"],
    )
    per_image_pairs = per_line.groupBy("image_id").agg(
        F.count_distinct("line_no", "value").alias("n_distinct_rows")
    )
    per_image = per_file.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("rows").alias("n_rows"),
        F.max("max_at_position").alias("max_at_position"),
        F.min("pairs").alias("min_pairs"),
        F.max("pairs").alias("max_pairs"),
    ).join(per_image_pairs, "image_id")
    return per_image.where((F.col("n_files") > 1) | (F.col("max_at_position") > 1)).select(
        "image_id", "n_files", F.col("n_rows").cast("bigint").alias("n_rows"), "n_distinct_rows",
        ((F.col("min_pairs") == F.col("n_distinct_rows")) & (F.col("max_pairs") == F.col("n_distinct_rows"))).alias("same_content"),
    )


def distinct_images(annotations: DataFrame) -> DataFrame:
    """The image population: every image with at least one kept annotation."""
    return annotations.select("image_id").distinct()


def crowded_images(annotations: DataFrame, k: int = 20) -> DataFrame:
    """The k images with the most kept annotations (a top-k report)."""
    per_image = annotations.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.count_distinct("class_name").alias("n_classes"),
    )
    top = per_image.orderBy(F.desc("n_annotations"), F.asc("image_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_annotations"), F.asc("image_id"))))
    return ranked.select(F.col("rank").cast("int"), "image_id", "n_annotations", "n_classes")


def objects_per_image_histogram(annotations: DataFrame) -> DataFrame:
    """How many images have each number of kept objects."""
    per_image = annotations.groupBy("image_id").agg(F.count(F.lit(1)).alias("objects"))
    return per_image.groupBy("objects").agg(F.count(F.lit(1)).alias("n_images"))


def approx_images_per_class(annotations: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct images per class estimated with HyperLogLog++ sketches.

    A 1% standard error keeps every estimate far inside a 5% error bound while
    each task merges fixed-size sketches instead of shuffling image ids.
    """
    return annotations.groupBy("class_name").agg(
        F.approx_count_distinct("image_id", relative_sd).alias("n_images"),
        F.count(F.lit(1)).alias("n_annotations"),
    )


def box_area_quantiles(annotations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of box area per class."""
    areas = annotations.where(F.col("bbox_area").isNotNull())
    q = F.percentile_approx(F.col("bbox_area").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return areas.groupBy("class_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "class_name", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99"),
    )


# Line problems that lose or corrupt data in the ETL (other classes and
# trailing separators are legitimate and parse fine).
DAMAGING_PROBLEMS = ["leading_space", "short", "bad_number", "inverted_box"]


def label_file_quarantine(lines: DataFrame, max_share: float = 0.2) -> DataFrame:
    """Per raw label file: damaged lines, their share, and whether to hold the file back."""
    flagged = with_image_id(line_problem(lines))
    per_file = flagged.groupBy("file_path", "image_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isin(DAMAGING_PROBLEMS)).alias("n_damaged"),
    )
    share = F.col("n_damaged") / F.col("n_lines")
    return per_file.withColumn("damaged_share", share).withColumn("quarantined", share > max_share)


def crowded_by_split(annotations: DataFrame, splits: DataFrame, factor: float = 10.0) -> DataFrame:
    """Images with more than ``factor`` times the median annotation count of their split.

    The exact median comes from how many images have each count, so no task sorts
    the images of a split.
    """
    per_image = annotations.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_annotations")).join(splits, "image_id")
    counts = per_image.groupBy("split", "n_annotations").agg(F.count(F.lit(1)).alias("n"))
    below = Window.partitionBy("split").orderBy("n_annotations").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"last": F.sum("n").over(below), "total": F.sum("n").over(Window.partitionBy("split"))})

    def at(place):
        return F.min(F.when(F.col("last") >= place, F.col("n_annotations")))

    median = (at(F.floor((F.col("total") + 1) / 2)) + at(F.floor((F.col("total") + 2) / 2))) / 2
    typical = placed.groupBy("split").agg(median.alias("typical_count"))
    return per_image.join(F.broadcast(typical), "split").where(
        F.col("n_annotations") > F.col("typical_count") * factor).select(
        "image_id", "split", "n_annotations", "typical_count", (F.col("n_annotations") / F.col("typical_count")).alias("ratio"))


def cold_storage_forecast(annotations: DataFrame, objects: DataFrame, after_hours: int = 2160) -> DataFrame:
    """Per UTC day, the annotated images that move to cold storage and the share of annotations moved by then."""
    sizes = annotations.groupBy("image_id").agg(F.count(F.lit(1)).alias("rows"))
    keyed = sizes.select(F.concat(F.lit("images/"), "image_id", F.lit(".png")).alias("key"), "rows")
    moved = F.to_date(F.col("last_modified") + F.make_dt_interval(hours=F.lit(after_hours)))
    days = objects.select("key", moved.alias("day")).join(keyed, "key").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("rows").alias("n_annotations"))
    # One row per day, whatever the number of images.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("n_annotations").over(until) / F.sum("n_annotations").over(Window.partitionBy())
    return days.select("day", "n_images", "n_annotations", share.alias("cold_share"))
