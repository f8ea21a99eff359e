"""Bring an exported dataset up to date, writing only what changed.

A dataset folder has ``images/<split>/<id>.png``, ``labels/<split>/<id>.txt`` and one
table per refresh under ``_states`` with the images it holds.  A refresh compares the
current annotations with the newest state.  It writes the files of added images and
the label files of changed ones.  An image keeps its split for good; added images are
split among themselves.

The manifest names lists of the images to train on, so an image that was removed is no
longer used as soon as the manifest is replaced.  Its files are not deleted here:
``obsolete_files`` names them for a clean-up.

If a refresh is interrupted, the next one finds the same differences and writes the same
files again.  An image whose files could not be written keeps its earlier state, and is
tried again by the next refresh.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.operators import datasets as ds
from detframe.operators.ranking import split_ids
from detframe.plans.training_set import MANIFEST_NAME, label_bodies
from detframe.schemas import CLASS_IDS
from detframe.session import checkpoint
from detframe.sources import files

STATE_SCHEMA = "image_id string, split string, digest string"


@dataclass
class Refresh:
    """What a refresh found for each image, the outcome of its writes, and the number of the new state."""

    plan: DataFrame
    written: DataFrame
    state: int


def newest_state(dest: str) -> int:
    """The number of the dataset's newest complete state, 0 for a new dataset."""
    found = files.list_folder(f"{dest}/_states")
    return max((int(name) for name in found if files.exists(f"{dest}/_states/{name}/_SUCCESS")), default=0)


def exported_images(spark: SparkSession, dest: str, state: int | None = None) -> DataFrame:
    """(image_id, split, digest of the label file) of the images in a state, by default the newest."""
    state = newest_state(dest) if state is None else state
    return spark.read.schema(STATE_SCHEMA).parquet(f"{dest}/_states/{state}") if state else spark.createDataFrame([], STATE_SCHEMA)


def plan_refresh(exported: DataFrame, annotations: DataFrame, objects: DataFrame, class_ids: dict[str, int] | None = None,
                 fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Per image its ``action``, ``split``, current label ``body`` and what the dataset held before.

    The actions are remove, fail (annotated, but without an image size or with an
    incomplete box), add, keep and update.
    """
    attached = ds.normalize_boxes(ds.attach_images(annotations, ds.sizes_by_image(objects).withColumn("split", F.lit(""))))
    bodies = label_bodies(attached, class_ids or CLASS_IDS).select("image_id", "body")
    current = annotations.select("image_id").distinct().join(bodies, "image_id", "left").withColumn("current", F.lit(True))
    before = exported.select("image_id", F.col("split").alias("old_split"), F.col("digest").alias("old_digest"))
    action = (F.when(F.col("current").isNull(), "remove").when(F.col("body").isNull(), "fail")
              .when(F.col("old_split").isNull(), "add")
              .when(F.sha2("body", 256) == F.col("old_digest"), "keep").otherwise("update"))
    # Written once, since the split of added images depends on it.
    compared = checkpoint(before.join(current, "image_id", "full").withColumn("action", action).drop("current"))
    added = split_ids(compared.where("action = 'add'").select("image_id"), "image_id", fraction, seed)
    return compared.join(added, "image_id", "left").withColumn("split", F.coalesce("old_split", "split"))


def refresh_dataset(spark: SparkSession, annotations: DataFrame, objects: DataFrame, dest: str, content: DataFrame | None = None,
                    image_root: str | None = None, class_ids: dict[str, int] | None = None, fraction: float = 0.8,
                    seed: int = 42) -> Refresh:
    """Write the differences between the dataset at ``dest`` and the annotations, then its new state and manifest.

    Image files come from ``content`` (image_id, content) or are copied from
    ``<image_root>/images/<id>.png``.
    """
    dest, class_ids, state = dest.rstrip("/"), class_ids or CLASS_IDS, newest_state(dest.rstrip("/"))
    plan = checkpoint(plan_refresh(exported_images(spark, dest, state), annotations, objects, class_ids, fraction, seed))

    def path(folder: str, ending: str):
        return F.concat(F.lit(f"{dest}/{folder}/"), "split", F.lit("/"), "image_id", F.lit(ending))

    no_source = F.lit(None).cast("string")
    labels = plan.where(F.col("action").isin("add", "update")).select(
        "image_id", path("labels", ".txt").alias("path"), F.encode("body", "UTF-8").alias("content"), no_source.alias("source"))
    added = plan.where("action = 'add'").select("image_id", path("images", ".png").alias("path"))
    if content is not None:
        images = added.join(content.select("image_id", "content"), "image_id", "left").withColumn("source", no_source)
    else:
        images = added.withColumns({
            "content": F.lit(None).cast("binary"), "source": F.concat(F.lit(f"{image_root}/images/"), "image_id", F.lit(".png"))})
    written = checkpoint(files.write_named_files(labels.unionByName(images), "path", "content", "source", keep=("image_id",)))

    failed = written.where(~F.col("ok")).select("image_id").distinct().withColumn("unwritten", F.lit(True))
    done = F.col("action").isin("add", "update", "keep") & F.col("unwritten").isNull()
    after = plan.where("action != 'remove'").join(failed, "image_id", "left").select(
        "image_id", F.when(done, F.col("split")).otherwise(F.col("old_split")).alias("split"),
        F.when(done, F.sha2("body", 256)).otherwise(F.col("old_digest")).alias("digest")).where(F.col("split").isNotNull())
    after.write.mode("overwrite").parquet(f"{dest}/_states/{state + 1}")
    _write_manifest(spark, dest, state + 1, class_ids)
    return Refresh(plan, written, state + 1)


def _write_manifest(spark: SparkSession, dest: str, state: int, class_ids: dict[str, int]) -> None:
    """Write the lists of images of a state, and then the manifest that names them."""
    images = exported_images(spark, dest, state)
    lines = [f"path: {dest}"]
    for split in ("train", "val"):
        folder = f"lists/{state}/{split}"
        images.where(F.col("split") == split).select(
            F.concat(F.lit(f"./images/{split}/"), "image_id", F.lit(".png"))).write.mode("overwrite").text(f"{dest}/{folder}")
        lines += [f"{split}:", *(f"  - {folder}/{name}" for name in sorted(files.list_folder(f"{dest}/{folder}")) if name.endswith(".txt"))]
    lines += ["names:", *(f"  {number}: {name}" for name, number in sorted(class_ids.items(), key=lambda item: item[1]))]
    files.write_text_file(f"{dest}/{MANIFEST_NAME}", "\n".join(lines) + "\n")


def obsolete_files(refresh: Refresh, dest: str) -> DataFrame:
    """(path) of the files of removed images, which the manifest no longer names."""
    kinds = F.explode(F.array(*(F.struct(F.lit(folder).alias("folder"), F.lit(ending).alias("ending"))
                                for folder, ending in (("images", ".png"), ("labels", ".txt")))))
    return refresh.plan.where("action = 'remove'").select("image_id", "split", kinds.alias("k")).select(
        F.concat(F.lit(f"{dest.rstrip('/')}/"), "k.folder", F.lit("/"), "split", F.lit("/"), "image_id", "k.ending").alias("path"))
