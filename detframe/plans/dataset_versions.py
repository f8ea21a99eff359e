"""One dataset version per retraining signal, so that new labels reach training by themselves.

A version holds the images that had arrived by its signal.  Its files are not copied
from version to version: every image is written once, into the folder of the version
it enters with, and keeps its split.  A version's manifest names the folders of all
versions up to it.

A manifest is written after all files it needs.  It is left out if a file is missing
or a split is empty, and a training job does not start without it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detframe.operators import datasets as ds
from detframe.operators import retraining as rt
from detframe.operators.ranking import split_ids
from detframe.plans.curation import curated
from detframe.plans.training_set import MANIFEST_NAME, head_bytes, label_bodies
from detframe.schemas import CLASS_IDS, RAW_BUCKET
from detframe.session import checkpoint, fresh_dir
from detframe.sources import files, tables

VERSION = ("bucket", "event_id")


@dataclass
class Versions:
    """The images that enter each version, and per version whether it can be trained on."""

    images: DataFrame
    versions: DataFrame


def entering_images(signals: DataFrame, admitted: DataFrame, images: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """(bucket, event_id, image_id, split, fired_at): the signal with which each image enters a bucket's datasets.

    Images that never arrived in a bucket were there before, and enter with its first
    signal.  Those that arrive after its last signal do not enter.  ``images`` has
    distinct ids.
    """
    fired = signals.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("event_id", "fired_at"))).alias("fired"))
    # One row per image and storage bucket; there are few signals, and fewer buckets.
    everywhere = images.select("image_id").join(F.broadcast(fired))
    arrived = rt.image_arrivals(admitted).withColumnRenamed("event_id", "arrival")
    covering = F.filter("fired", lambda signal: F.col("arrival").isNull() | (signal["event_id"] >= F.col("arrival")))
    entered = checkpoint(everywhere.join(arrived, ["bucket", "image_id"], "left").withColumn("_signal", F.get(covering, 0)).where(
        "_signal is not null").select("bucket", "_signal.event_id", "image_id", "_signal.fired_at"))
    splits = split_ids(entered.select(*VERSION, "image_id"), "image_id", fraction, seed, within=VERSION)
    return splits.join(entered, [*VERSION, "image_id"])


def write_versions(signals: DataFrame, admitted: DataFrame, annotations: DataFrame, objects: DataFrame, dest: str,
                   content: DataFrame | None = None, image_root: str | None = None,
                   class_ids: dict[str, int] | None = None) -> Versions:
    """Write the files and manifests of every signal's dataset version under ``dest``.

    Image files come from ``content`` (image_id, content) or are copied from
    ``<image_root>/images/<id>.png``.
    """
    dest, class_ids, spark = dest.rstrip("/"), class_ids or CLASS_IDS, signals.sparkSession
    signals = checkpoint(signals)
    attached = ds.normalize_boxes(ds.attach_images(annotations, ds.sizes_by_image(objects)))
    bodies = checkpoint(label_bodies(attached, class_ids, ("image_id",)))
    images = checkpoint(entering_images(signals, admitted, bodies).join(bodies, "image_id"))

    def path(kind: str, ending: str):
        return F.concat(F.lit(f"{dest}/"), "bucket", F.lit("/"), "event_id", F.lit(f"/{kind}/"), "split", F.lit("/"), "image_id", F.lit(ending))

    no_source = F.lit(None).cast("string")
    labels = images.select(*VERSION, path("labels", ".txt").alias("path"), F.encode("body", "UTF-8").alias("content"), no_source.alias("source"))
    pictures = images.select(*VERSION, "image_id", path("images", ".png").alias("path"))
    if content is not None:
        pictures = pictures.join(content.select("image_id", "content"), "image_id", "left").withColumn("source", no_source)
    else:
        pictures = pictures.withColumns({"content": F.lit(None).cast("binary"),
                                         "source": F.concat(F.lit(f"{image_root}/images/"), "image_id", F.lit(".png"))})
    written = checkpoint(files.write_named_files(
        labels.unionByName(pictures.drop("image_id")), "path", "content", "source", keep=VERSION))

    lost = written.groupBy("bucket", F.col("event_id").cast("long").alias("event_id")).agg(F.count_if(~F.col("ok")).alias("lost"))
    sizes = images.groupBy(*VERSION).agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "val").alias("val"))
    so_far = Window.partitionBy("bucket").orderBy("event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = signals.select(*VERSION).join(sizes, [*VERSION], "left").join(lost, [*VERSION], "left").fillna(0)
    # A version whose images all went to one split has no folder for the other.
    adds = F.array_compact(F.array(*[F.when(F.col(name) > 0, F.lit(name)) for name in ("train", "val")]))
    held = counted.select(*VERSION, adds.alias("adds"),
                          *[F.sum(name).over(so_far).alias(name) for name in ("train", "val", "lost")])
    versions = checkpoint(held.withColumn("trainable", F.expr("train > 0 and val > 0 and lost = 0")))
    _write_manifests(versions, dest, class_ids)
    return Versions(images, versions)


def _write_manifests(versions: DataFrame, dest: str, class_ids: dict[str, int]) -> None:
    """Write the manifest of every trainable version; the driver sees one row per signal."""
    folders: dict[str, dict[str, list[str]]] = {}
    for version in versions.orderBy(*VERSION).collect():
        used = folders.setdefault(version["bucket"], {"train": [], "val": []})
        for split in version["adds"]:
            used[split].append(f"  - {version['event_id']}/images/{split}")
        if version["trainable"]:
            lines = [f"path: {dest}/{version['bucket']}"]
            for split in ("train", "val"):
                lines += [f"{split}:", *used[split]]
            lines += ["names:", *(f"  {number}: {name}" for name, number in sorted(class_ids.items(), key=lambda item: item[1]))]
            files.write_text_file(f"{dest}/{version['bucket']}/{version['event_id']}/{MANIFEST_NAME}", "\n".join(lines) + "\n")


def retraining_datasets(spark: SparkSession, root: str, threshold: int = 500, min_days: float = 3.0) -> DataFrame:
    """The images that enter the dataset of each retraining signal, with their split and label file."""
    dest = fresh_dir(spark, "dataset_versions")
    every_object = tables.image_objects(spark, root)
    objects = tables.image_objects(spark, root, RAW_BUCKET)
    admitted = checkpoint(rt.admit_labels(tables.read_table(spark, root, "label_arrivals"), every_object))
    signals = rt.retrain_signals(spark, admitted, threshold, min_days)
    made = write_versions(signals, admitted, curated(spark, root), objects, dest, content=head_bytes(objects))
    return made.images.select("bucket", "image_id", "event_id", "fired_at", "split", "body")
