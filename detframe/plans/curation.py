"""Label curation jobs over the raw label lines of a table folder.

Each public function takes a session and the folder that holds the tables
and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from detframe.operators import annotations as ann
from detframe.operators import profiling
from detframe.schemas import DETECTION_CLASSES
from detframe.session import checkpoint, fresh_dir
from detframe.sources import sinks, tables

log = logging.getLogger(__name__)

ETL_METRIC_UNITS = {
    "ProcessedImages": "Count",
    "FailedImages": "Count",
    "ProcessedAnnotations": "Count",
    "AvgFileSize": "Bytes",
}


# A source folder that is run even if it holds no label files, so that its absence is noticed.
EXPECTED_LABEL_FOLDER = "store://lake-raw/labels_missing"


def curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated annotation rows derived from the raw label lines."""
    return ann.curate_annotations(tables.label_lines(spark, root))


def with_image_id(spark: SparkSession, root: str) -> DataFrame:
    return ann.with_image_id(tables.label_lines(spark, root)).select("file_path", "line_no", "value", "image_id")


def parse_labels(spark: SparkSession, root: str) -> DataFrame:
    parsed = ann.parse_labels(tables.label_lines(spark, root))
    return parsed.select("file_path", "line_no", "class_name", *ann.LABEL_FIELDS)


def filter_classes(spark: SparkSession, root: str) -> DataFrame:
    parsed = ann.parse_labels(tables.label_lines(spark, root))
    return ann.filter_classes(parsed).select("file_path", "line_no", "class_name", "x1", "y1", "x2", "y2")


def box_geometry(spark: SparkSession, root: str) -> DataFrame:
    kept = ann.filter_classes(ann.parse_labels(tables.label_lines(spark, root)))
    return ann.with_box_geometry(kept).select(
        "file_path", "line_no", "bbox_width", "bbox_height", "bbox_area", "center_x_pixels", "center_y_pixels"
    )


def etl_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ann.etl_metrics(tables.label_lines(spark, root))


def failed_metrics(spark: SparkSession) -> DataFrame:
    """The run metrics of an ETL that failed, which need no source."""
    return spark.range(1).select(
        F.lit(0).cast("bigint").alias("processed_images"), F.lit(0).cast("bigint").alias("processed_annotations"),
        F.lit(0.0).alias("avg_file_size"), F.lit(1).alias("failed_images"))


def run_label_etl(spark: SparkSession, lines: DataFrame | Callable[[], DataFrame], table_path: str, metrics_path: str,
                  table_name: str = "annotations", namespace: str = "Detector/DataEng",
                  classes: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Curate ``lines``, or what it returns when called, into the annotation table and publish the run metrics.

    The table is overwritten (unpartitioned) so reruns never duplicate rows,
    then registered under ``table_name``.  Line counts and characters are
    observed during the single write pass; distinct images are counted from
    the written table.  Metrics are published even when the run fails, also
    when the lines cannot be opened.
    """
    line_stats = Observation("label_lines")
    try:
        opened = lines() if callable(lines) else lines
        observed = opened.observe(line_stats, F.count(F.lit(1)).alias("n"), F.sum(F.length("value")).alias("chars"))
        curated_rows = ann.curate_annotations(observed, classes or DETECTION_CLASSES)
        sinks.write_table(curated_rows, table_path)
        sinks.register_table(spark, table_name, table_path)
        written = spark.read.parquet(table_path)
        counts = written.agg(
            F.count_distinct("image_id").alias("processed_images"),
            F.count(F.lit(1)).alias("processed_annotations"),
        )
        stats = line_stats.get
        avg_len = float(stats["chars"]) / stats["n"] if stats.get("n") else 0.0
        metrics = counts.select(
            "processed_images", "processed_annotations",
            F.lit(avg_len).cast("double").alias("avg_file_size"),
            F.lit(0).cast("int").alias("failed_images"),
        )
    except Exception:
        sinks.append_metrics(sinks.metric_points(spark, failed_metrics(spark), ETL_METRIC_UNITS, namespace), metrics_path)
        raise
    sinks.append_metrics(sinks.metric_points(spark, metrics, ETL_METRIC_UNITS, namespace), metrics_path)
    return written, metrics


def label_etl(spark: SparkSession, root: str) -> DataFrame:
    """Raw label lines -> curated annotation table, with published metrics."""
    out = fresh_dir(spark, "label_etl")
    written, _ = run_label_etl(spark, lambda: tables.label_lines(spark, root), f"{out}/annotations", f"{out}/metrics")
    return written


def write_metrics(spark: SparkSession, root: str, namespace: str = "Detector/DataEng",
                  metrics_path: str | None = None) -> DataFrame:
    """The ETL metrics as named points with units, appended to the metrics table at ``metrics_path``.

    Returns the whole table; without a path it is a new one.  If the lines
    cannot be read, the metrics of a failed run are appended.
    """
    path = metrics_path or f"{fresh_dir(spark, 'etl_metrics')}/metrics"
    try:
        metrics = checkpoint(ann.etl_metrics(tables.label_lines(spark, root)))
    except Exception:
        sinks.append_metrics(sinks.metric_points(spark, failed_metrics(spark), ETL_METRIC_UNITS, namespace), path)
        raise
    sinks.append_metrics(sinks.metric_points(spark, metrics, ETL_METRIC_UNITS, namespace), path)
    return spark.read.parquet(path)


def class_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_statistics(curated(spark, root))


def malformed_label_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.malformed_label_report(tables.label_lines(spark, root))


def duplicate_label_files(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_label_files(tables.label_lines(spark, root))


def label_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return profiling.label_file_inventory(tables.label_lines(spark, root))


def distinct_images(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_images(curated(spark, root))


def crowded_images(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return profiling.crowded_images(curated(spark, root), k)


def objects_per_image_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiling.objects_per_image_histogram(curated(spark, root))


def approx_images_per_class(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_images_per_class(curated(spark, root))


def box_area_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_area_quantiles(curated(spark, root))


def upsert_annotations(spark: SparkSession, current: DataFrame, increment: DataFrame, table_root: str) -> DataFrame:
    """Create the curated table from ``current``, then merge ``increment`` into it.

    Every image present in the increment ends up with exactly the increment's
    rows; all other images keep their rows.  See ``sources.versioned``.
    """
    from detframe.schemas import ANNOTATION_SCHEMA
    from detframe.sources import versioned

    versioned.create(current.select(*ann.ANNOTATION_COLUMNS), table_root)
    return versioned.replace_images(spark, table_root, increment.select(*ann.ANNOTATION_COLUMNS), ANNOTATION_SCHEMA)


def label_file_quarantine(spark: SparkSession, root: str, max_share: float = 0.2) -> DataFrame:
    """Label files whose share of damaged lines is above ``max_share`` are held back."""
    return profiling.label_file_quarantine(tables.label_lines(spark, root), max_share)


def run_label_etl_by_folder(spark: SparkSession, lines: DataFrame, folders: DataFrame, table_path: str, metrics_path: str,
                            namespace: str = "Detector/DataEng") -> DataFrame:
    """Curate every folder's label files as a run of its own, but all of them together.

    The annotations are written by ``run``, the folder ('.' for the top one), so that
    each run's rows can be read alone.  A folder without files is a failed run and
    stops no other.  All runs' metrics are appended to the metrics table; an error there
    is logged.  Returns (folder, metric_name, value, unit).
    """
    listed = folders.select("folder").distinct()
    # Every run has a folder of its own in the table, so there are few; most lines can be in one of them.
    tagged = ann.with_folder(lines).join(F.broadcast(listed), "folder", "left_semi")
    run = F.when(F.col("folder") == "", ".").otherwise(F.col("folder"))
    parsed = ann.with_box_geometry(ann.filter_classes(ann.parse_labels(ann.with_image_id(tagged))))
    sinks.write_table(parsed.select(*ann.ANNOTATION_COLUMNS, run.alias("run")), table_path, partition_by=["run"])
    metrics = checkpoint(ann.metrics_by_folder(lines, listed))
    points = metrics.select("folder", F.explode(F.array(*(
        F.struct(F.lit(name).alias("metric_name"), F.col(sinks.metric_column(name)).cast("double").alias("value"),
                 F.lit(unit).alias("unit")) for name, unit in ETL_METRIC_UNITS.items()))).alias("m")).select("folder", "m.*")
    sinks.append_metrics(points.select(F.current_timestamp().alias("ts"), F.lit(namespace).alias("namespace"),
                                       "metric_name", "value", "unit", "folder"), metrics_path)
    return points


def label_etl_runs(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """The run metrics of the label ETL per source folder.

    By default these are all folders that have label files, and one that should have some.
    """
    lines, out = tables.label_lines(spark, root), fresh_dir(spark, "label_etl_runs")
    if folders is None:
        expected = spark.createDataFrame([(EXPECTED_LABEL_FOLDER,)], "folder string")
        listed = ann.with_folder(lines).select("folder").distinct().unionByName(expected)
    else:
        listed = spark.createDataFrame([(folder,) for folder in folders], "folder string")
    return run_label_etl_by_folder(spark, lines, listed, f"{out}/annotations", f"{out}/metrics")
