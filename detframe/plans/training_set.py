"""Training-set jobs: sample, split, size, normalize, render and export.

The export writes ``images/<split>/<id>.png`` and ``labels/<split>/<id>.txt``
into a fresh versioned folder, persists one status row per image, and only
then writes the ``data.yaml`` manifest, and only when no image failed.  The
manifest is the commit marker a training job checks before it starts.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detframe.operators import datasets as ds
from detframe.operators import profiling
from detframe.operators.ranking import sample_ids, split_ids
from detframe.plans.curation import curated
from detframe.schemas import CLASS_IDS, RAW_BUCKET
from detframe.session import checkpoint, fresh_dir
from detframe.sources import files, sinks, tables

MANIFEST_NAME = "data.yaml"

# The annotation columns that an export reads.
BOX_COLUMNS = ("image_id", "line_no", "class_name", "x1", "y1", "x2", "y2")
GEOMETRY_COLUMNS = ("bbox_width", "bbox_height", "center_x_pixels", "center_y_pixels")

log = logging.getLogger(__name__)


def manifest_text(path: str, names: dict[int, str]) -> str:
    lines = [f"path: {path}", "train: images/train", "val: images/val", "names:"]
    lines += [f"  {i}: {n}" for i, n in sorted(names.items())]
    return "\n".join(lines) + "\n"


def prepared_images(spark: SparkSession, annotations: DataFrame, objects: DataFrame, n: int | None = None,
                    seed: int = 42, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(per-image table with split and size, normalized annotation rows).

    The per-image table is written once so the ranking behind the split is not
    recomputed by each use; with no sample size the sample is the population.
    """
    population = profiling.distinct_images(annotations)
    sampled = sample_ids(population, "image_id", n, seed).select("image_id") if n else population
    splits = split_ids(sampled, "image_id", fraction, seed)
    images = checkpoint(ds.image_table(splits, ds.sizes_by_image(objects)))
    normalized = ds.normalize_boxes(ds.attach_images(annotations, images))
    return images, normalized


def label_bodies(normalized: DataFrame, class_ids: dict[str, int] | None = None,
                 keys: tuple[str, ...] = ("image_id", "split")) -> DataFrame:
    """Label file bodies of images that have a size and no NULL box value."""
    encoded = ds.label_lines_text(ds.encode_classes(normalized.where(~F.col("missing")), class_ids))
    null_value = F.col("cx").isNull() | F.col("cy").isNull() | F.col("w").isNull() | F.col("h").isNull()
    return ds.build_label_files(encoded.withColumn("text", F.when(~null_value, F.col("text"))), keys)


@dataclass
class Export:
    version_path: str
    status: DataFrame
    files: DataFrame
    manifest_written: bool


def run_export(spark: SparkSession, annotations: DataFrame, objects: DataFrame, dest_root: str,
               content: DataFrame | None = None, image_root: str | None = None, n: int | None = None,
               seed: int = 42, fraction: float = 0.8, class_ids: dict[str, int] | None = None) -> Export:
    """Export the dataset into a new version folder under ``dest_root``.

    Image files come from ``content`` (``image_id, content`` rows, small
    payloads) or are copied from ``<image_root>/<key>``.  The per-image status
    is written once as a table before the manifest decision, so file writes
    are never repeated by later actions.
    """
    class_ids = class_ids or CLASS_IDS
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    version_path = f"{dest_root.rstrip('/')}/{version}"
    status_path = f"{dest_root.rstrip('/')}/_status/{version}"

    images, normalized = prepared_images(spark, annotations, objects, n, seed, fraction)
    normalized = checkpoint(normalized.select(*BOX_COLUMNS, "split", "missing", "cx", "cy", "w", "h"))
    bodies = label_bodies(normalized, class_ids, ("image_id",))
    status = checkpoint(ds.image_status(normalized).join(bodies, "image_id", "left"))
    ok_images = status.where("ok")

    label_files = ok_images.select(
        "image_id", F.lit("label").alias("kind"),
        F.concat(F.lit(f"{version_path}/labels/"), "split", F.lit("/"), "image_id", F.lit(".txt")).alias("path"),
        F.encode("body", "UTF-8").alias("content"), F.lit(None).cast("string").alias("source"),
    )
    if content is not None:
        image_rows = ok_images.select("image_id", "split").join(content.select("image_id", "content"), "image_id", "left").withColumn(
            "source", F.lit(None).cast("string"))
    else:
        image_rows = ok_images.join(images.select("image_id", "key"), "image_id").select(
            "image_id", "split", F.lit(None).cast("binary").alias("content"),
            F.concat(F.lit(f"{(image_root or '').rstrip('/')}/"), "key").alias("source"))
    image_files = image_rows.select(
        "image_id", F.lit("image").alias("kind"),
        F.concat(F.lit(f"{version_path}/images/"), "split", F.lit("/"), "image_id", F.lit(".png")).alias("path"),
        "content", "source",
    )
    results = checkpoint(files.write_named_files(label_files.unionByName(image_files), "path", "content", "source",
                                                 keep=("image_id", "kind")))
    written = results.groupBy("image_id").agg(
        F.bool_and("ok").alias("_written"),
        F.first(F.when(~F.col("ok"), F.col("error")), ignorenulls=True).alias("_write_error"),
    )
    final = status.join(written, "image_id", "left")
    ok = F.col("ok") & F.coalesce(F.col("_written"), F.lit(False))
    error = F.coalesce(F.col("error"), F.when(~ok, F.concat(F.lit("write failed: "), F.coalesce("_write_error", F.lit("?")))))
    final.select("image_id", "split", ok.alias("ok"), error.alias("error"),
                 F.when(ok, F.col("body")).alias("body")).write.mode("overwrite").parquet(status_path)

    persisted = spark.read.parquet(status_path)
    failures = persisted.agg(F.count_if(~F.col("ok")).alias("n")).collect()[0]["n"]
    manifest_written = failures == 0
    if manifest_written:
        files.write_text_file(f"{version_path}/{MANIFEST_NAME}", manifest_text(version_path, {v: k for k, v in class_ids.items()}))
    return Export(version_path, persisted, results, manifest_written)


def exported_files(spark: SparkSession, result: Export) -> DataFrame:
    """(key) of every file an export stored, from the table of its writes; storage is not listed."""
    start = len(result.version_path) + 2
    stored = result.files.where("ok").select(F.substr("path", F.lit(start)).alias("key"))
    manifest = spark.range(int(result.manifest_written)).select(F.lit(MANIFEST_NAME).alias("key"))
    return stored.unionByName(manifest)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """(key, size) of every file under ``folder``, for datasets exported elsewhere; contents are not read."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length"))
    return found.select(F.regexp_extract("path", f"/{name}/(.*)$", 1).alias("key"), F.col("length").alias("size"))


def dataset_inventory_of(listed: DataFrame) -> DataFrame:
    """Image and label counts per split plus the manifest, as one row."""
    key = F.col("key")
    return listed.agg(
        F.count_if(key.startswith("images/train/")).alias("train_images"),
        F.count_if(key.startswith("images/val/")).alias("val_images"),
        F.count_if(key.startswith("labels/train/")).alias("train_labels"),
        F.count_if(key.startswith("labels/val/")).alias("val_labels"),
        F.coalesce(F.bool_or(key == MANIFEST_NAME), F.lit(False)).alias("has_manifest"),
    ).withColumn(
        "total_objects",
        F.col("train_images") + F.col("val_images") + F.col("train_labels") + F.col("val_labels") + 1,
    )


def validate_dataset_of(inventory: DataFrame) -> DataFrame:
    """Accept a dataset only when the manifest exists and both splits have images."""
    reason = (
        F.when(~F.col("has_manifest"), "missing manifest")
        .when(F.col("train_images") <= 0, "no train images")
        .when(F.col("val_images") <= 0, "no val images")
    )
    return inventory.select(reason.isNull().alias("ok"), reason.alias("reason"))


# ----------------------------------------------------------------------------
# Jobs over a table folder.


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects of the raw zone, where the dataset's images are stored."""
    return tables.image_objects(spark, root, RAW_BUCKET)


def sample_images(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    return sample_ids(profiling.distinct_images(curated(spark, root)), "image_id", n, seed)


def split_train_val(spark: SparkSession, root: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    return split_ids(profiling.distinct_images(curated(spark, root)), "image_id", fraction, seed)


def image_sizes(spark: SparkSession, root: str) -> DataFrame:
    return ds.image_sizes(tables.image_objects(spark, root))


def attach_images(spark: SparkSession, root: str) -> DataFrame:
    images, normalized = prepared_images(spark, curated(spark, root), _objects(spark, root))
    return normalized.select("image_id", "line_no", "class_name", "split", "img_w", "img_h", "missing")


def encode_classes(spark: SparkSession, root: str) -> DataFrame:
    return ds.encode_classes(curated(spark, root)).select("image_id", "line_no", "class_name", "class_id")


def normalize_boxes(spark: SparkSession, root: str) -> DataFrame:
    _, normalized = prepared_images(spark, curated(spark, root), _objects(spark, root))
    return normalized.select("image_id", "line_no", "class_name", "cx", "cy", "w", "h")


def build_label_files(spark: SparkSession, root: str) -> DataFrame:
    _, normalized = prepared_images(spark, curated(spark, root), _objects(spark, root))
    return label_bodies(normalized)


def export_tables(spark: SparkSession, root: str) -> Export:
    """Export the dataset of a table folder; the jobs below take the result, so that one export serves all."""
    objects = _objects(spark, root)
    # The raw lines are parsed once, into a table that all steps read.
    annotations = checkpoint(curated(spark, root).select(*BOX_COLUMNS, *GEOMETRY_COLUMNS))
    return run_export(spark, annotations, objects, fresh_dir(spark, "datasets"), content=head_bytes(objects))


def export_dataset(spark: SparkSession, root: str, export: Export | None = None) -> DataFrame:
    """Export the dataset; one status row per split image.

    The image table holds each object's leading bytes, which is what gets
    written as the image file here; with a real store use ``run_export`` with
    ``image_root`` to copy whole objects by key.
    """
    result = export or export_tables(spark, root)
    return result.status.select("image_id", "split", "ok", "error",
                                F.lit(result.manifest_written).alias("manifest_written"))


def dataset_manifest(spark: SparkSession, root: str, export: Export | None = None) -> DataFrame:
    result = export or export_tables(spark, root)
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("train", T.StringType()),
        T.StructField("val", T.StringType()), T.StructField("names", T.MapType(T.IntegerType(), T.StringType())),
    ])
    rows = [(result.version_path, "images/train", "images/val", {v: k for k, v in CLASS_IDS.items()})] \
        if result.manifest_written else []
    return spark.createDataFrame(rows, schema)


def prepare_dataset(spark: SparkSession, annotations: DataFrame, objects: DataFrame, dest_root: str,
                    content: DataFrame | None = None, image_root: str | None = None, n: int | None = None,
                    seed: int = 42, fraction: float = 0.8) -> tuple[Export, dict]:
    """Export the dataset, then run the dataset check on what was written.

    Returns the export and the check's verdict (``ok``, ``reason``); a
    training step must refuse the dataset unless ``ok`` holds.
    """
    result = run_export(spark, annotations, objects, dest_root, content, image_root, n, seed, fraction)
    verdict = validate_dataset_of(dataset_inventory_of(exported_files(spark, result))).collect()[0].asDict()
    if not verdict["ok"]:
        log.warning("dataset %s refused: %s", result.version_path, verdict["reason"])
    return result, verdict


def head_bytes(objects: DataFrame) -> DataFrame:
    """(image_id, content) with the leading bytes of each stored image, which stand in for its file."""
    return ds.sizes_by_image(objects, keep=("head",)).select("image_id", F.col("head").alias("content"))


def dataset_preparation(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Sample, split, size, normalize, render and export; one row per selected image.

    The raw lines are parsed once, into a curated table that all steps read.
    """
    table_path = f"{fresh_dir(spark, 'curated')}/annotations"
    sinks.write_table(curated(spark, root), table_path)
    objects = _objects(spark, root)
    result, _ = prepare_dataset(spark, tables.annotations(spark, table_path), objects, fresh_dir(spark, "datasets"),
                                content=head_bytes(objects), n=n)
    return result.status.select("image_id", "split", "ok", "error", "body")


def dataset_inventory(spark: SparkSession, root: str, export: Export | None = None) -> DataFrame:
    result = export or export_tables(spark, root)
    return dataset_inventory_of(exported_files(spark, result))


def validate_dataset(spark: SparkSession, root: str, export: Export | None = None) -> DataFrame:
    result = export or export_tables(spark, root)
    return validate_dataset_of(dataset_inventory_of(exported_files(spark, result)))


def class_balance_by_split(spark: SparkSession, root: str) -> DataFrame:
    annotations = curated(spark, root)
    splits = split_ids(profiling.distinct_images(annotations))
    return ds.class_balance_by_split(annotations, splits)


def image_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ds.image_label_coverage(_objects(spark, root), curated(spark, root))


def out_of_frame_boxes(spark: SparkSession, root: str) -> DataFrame:
    return ds.out_of_frame_boxes(curated(spark, root), ds.sizes_by_image(_objects(spark, root)))


def crowded_image_split_audit(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Images whose annotation count is far above what is typical of their split."""
    annotations = curated(spark, root)
    return profiling.crowded_by_split(annotations, split_ids(profiling.distinct_images(annotations)), factor)


def cold_storage_forecast(spark: SparkSession, root: str, after_hours: int = 2160) -> DataFrame:
    """When annotated images move to cold storage, where dataset preparation cannot read them."""
    return profiling.cold_storage_forecast(curated(spark, root), _objects(spark, root), after_hours)
