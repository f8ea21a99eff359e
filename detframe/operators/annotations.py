"""Label ETL: raw label lines -> curated annotation rows.

The chain is narrow (no shuffle): tag with the image id, split and cast the
fields, keep the detection classes, add the pixel geometry.  Only the metrics
(a distinct image count) shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.functions.text import (
    IMAGE_ID_PATTERN,
    image_id_from_path,
    integer_part_or_null,
    is_decimal_number,
    label_tokens,
    to_float_or_null,
)
from detframe.schemas import ANNOTATION_COLUMNS, DETECTION_CLASSES, LABEL_FIELDS


def with_image_id(lines: DataFrame, path_col: str = "file_path", pattern: str = IMAGE_ID_PATTERN) -> DataFrame:
    """Add ``image_id``: the digits right before the final '.txt' ('' if none)."""
    return lines.withColumn("image_id", image_id_from_path(F.col(path_col), pattern))


def _field(tokens: Column, position: int, name: str) -> Column:
    token = F.get(tokens, position)
    if name == "occluded":
        return integer_part_or_null(token)
    return to_float_or_null(token)


def parse_labels(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``class_name`` and the fifteen typed fields parsed from each line.

    Missing and non-numeric tokens become NULL, extra tokens are ignored and a
    leading separator yields an empty class name, so malformed lines never fail
    the job.
    """
    tokens = F.col("_tokens")
    fields = {"class_name": F.get(tokens, 0)}
    for position, name in enumerate(LABEL_FIELDS, start=1):
        fields[name] = _field(tokens, position, name)
    return lines.withColumn("_tokens", label_tokens(F.col(value_col))).withColumns(fields).drop("_tokens")


def filter_classes(df: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Keep rows whose class name is exactly one of ``classes``."""
    return df.where(F.col("class_name").isin(classes or DETECTION_CLASSES))


def with_box_geometry(df: DataFrame) -> DataFrame:
    """Add pixel width, height and area (float) and the box centre (double)."""
    width = (F.col("x2") - F.col("x1")).cast("float")
    height = (F.col("y2") - F.col("y1")).cast("float")
    return df.withColumns({"bbox_width": width, "bbox_height": height}).withColumns({
        "bbox_area": (F.col("bbox_width") * F.col("bbox_height")).cast("float"),
        "center_x_pixels": F.col("x1").cast("double") + F.col("bbox_width").cast("double") / 2,
        "center_y_pixels": F.col("y1").cast("double") + F.col("bbox_height").cast("double") / 2,
    })


def curate_annotations(lines: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """The curated annotation table: one row per kept label line."""
    parsed = parse_labels(with_image_id(lines))
    return with_box_geometry(filter_classes(parsed, classes)).select(*ANNOTATION_COLUMNS)


def etl_metrics(lines: DataFrame, classes: list[str] | None = None, failed: bool = False) -> DataFrame:
    """The ETL's four run metrics as one row, in a single pass over the lines.

    ``processed_annotations`` counts kept lines and ``processed_images`` their
    distinct image ids; ``avg_file_size`` is the mean characters per raw line
    before any filter (0.0 for no lines).  A failed run reports
    ``failed_images`` 1 and zero counts.
    """
    kept = parse_labels(with_image_id(lines)).withColumn(
        "_kept", F.coalesce(F.col("class_name").isin(classes or DETECTION_CLASSES), F.lit(False))
    )
    if failed:
        images, annotations = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    else:
        images = F.count_distinct(F.when(F.col("_kept"), F.col("image_id")))
        annotations = F.count_if(F.col("_kept"))
    return kept.agg(
        images.alias("processed_images"),
        annotations.alias("processed_annotations"),
        F.coalesce(F.avg(F.length("value")), F.lit(0.0)).alias("avg_file_size"),
        F.lit(1 if failed else 0).cast("int").alias("failed_images"),
    )


def line_problem(lines: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Add ``reason``: the first problem of a raw label line, or 'ok'."""
    classes = classes or DETECTION_CLASSES
    tokens = label_tokens(F.col("value"))
    n = F.size(tokens)
    numbers_ok = F.forall(F.slice(tokens, 2, 14), lambda t: is_decimal_number(t))
    x1, y1, x2, y2 = (to_float_or_null(F.get(tokens, i)) for i in (4, 5, 6, 7))
    reason = (
        F.when(F.trim(F.col("value"), F.lit(" \t\r\n")) == "", "blank")
        .when(F.col("value").rlike("^[ \t\r\n]"), "leading_space")
        .when(~F.coalesce(F.get(tokens, 0).isin(classes), F.lit(False)), "other_class")
        .when(n < 15, "short")
        .when(~numbers_ok, "bad_number")
        .when(n > 15, "extra_tokens")
        .when((x2 < x1) | (y2 < y1), "inverted_box")
        .otherwise("ok")
    )
    return lines.withColumn("reason", reason)


def with_folder(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``folder``: the path before its last slash, '' without one."""
    path = F.col(path_col)
    name = F.length(F.substring_index(path, "/", -1))
    return lines.withColumn("folder", F.substring(path, F.lit(1), F.greatest(F.length(path) - name - 1, F.lit(0))))


def metrics_by_folder(lines: DataFrame, folders: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """The ETL's run metrics of every folder in one pass; a folder without lines is a failed run."""
    kept = F.coalesce(F.get(label_tokens(F.col("value")), 0).isin(classes or DETECTION_CLASSES), F.lit(False))
    found = with_folder(with_image_id(lines)).withColumn("_kept", kept).groupBy("folder").agg(
        F.count_distinct(F.when(F.col("_kept"), F.col("image_id"))).alias("processed_images"),
        F.count_if("_kept").alias("processed_annotations"), F.avg(F.length("value")).alias("avg_file_size"),
        F.lit(0).alias("failed_images"))
    return folders.select("folder").distinct().join(found, "folder", "left").fillna({
        "processed_images": 0, "processed_annotations": 0, "avg_file_size": 0.0, "failed_images": 1})
