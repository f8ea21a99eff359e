"""Training-set preparation: sizes, splits, normalized boxes, label files.

Only image ids, sizes and boxes shuffle.  Image bytes are copied by path
inside the export tasks and never enter a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.functions.binary import png_dimensions
from detframe.functions.formatting import fixed6
from detframe.schemas import CLASS_IDS, RAW_BUCKET

# Lines per partial label body: a hot image's lines are joined in pieces of
# this many lines by many tasks before its pieces are concatenated.
LABEL_CHUNK_LINES = 4096


def image_sizes(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pixel width and height from each object's PNG header bytes; ``keep`` names columns that stay."""
    valid, width, height = png_dimensions(F.col("head"))
    return objects.select("bucket", "key", valid.alias("valid"), width.alias("img_w"), height.alias("img_h"), *keep)


def sizes_by_image(objects: DataFrame, bucket: str = RAW_BUCKET, prefix: str = "images/", suffix: str = ".png",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid image sizes keyed by image id, for ``<prefix><image_id><suffix>``; ``keep`` names columns that stay."""
    sized = image_sizes(objects.where(F.col("bucket") == bucket), keep)
    stem = F.expr(f"substring(key, {len(prefix) + 1}, length(key) - {len(prefix) + len(suffix)})")
    keyed = sized.where(F.col("key").startswith(prefix) & F.col("key").endswith(suffix)).withColumn("image_id", stem)
    return keyed.where(F.concat(F.lit(prefix), F.col("image_id"), F.lit(suffix)) == F.col("key")).select(
        "image_id", "key", "valid", F.when(F.col("valid"), F.col("img_w")).alias("img_w"),
        F.when(F.col("valid"), F.col("img_h")).alias("img_h"), *keep,
    )


def image_table(splits: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per split image with its size (NULL when missing or invalid)."""
    return splits.join(sizes.select("image_id", "key", "img_w", "img_h"), "image_id", "left")


def attach_images(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """Annotations of split images with split and size; ``missing`` flags no size.

    ``images`` has one row per image, so the join's only skew is a hot image
    on the annotation side, which adaptive execution splits.
    """
    joined = annotations.join(images, "image_id", "inner")
    return joined.withColumn("missing", F.col("img_w").isNull() | F.col("img_h").isNull())


def encode_classes(df: DataFrame, class_ids: dict[str, int] | None = None) -> DataFrame:
    """Add ``class_id`` from a literal map; rows with unmapped names are dropped."""
    mapping = class_ids or CLASS_IDS
    lookup = F.create_map(*[x for name, cid in mapping.items() for x in (F.lit(name), F.lit(cid))])
    return df.withColumn("class_id", F.try_element_at(lookup, F.col("class_name")).cast("int")).where(
        F.col("class_id").isNotNull()
    )


def normalize_boxes(df: DataFrame) -> DataFrame:
    """Centre and size relative to the image, in double, without clamping."""
    w = F.col("img_w").cast("double")
    h = F.col("img_h").cast("double")
    return df.withColumns({
        "cx": F.try_divide(F.col("center_x_pixels"), w),
        "cy": F.try_divide(F.col("center_y_pixels"), h),
        "w": F.try_divide(F.col("bbox_width").cast("double"), w),
        "h": F.try_divide(F.col("bbox_height").cast("double"), h),
    })


def label_lines_text(df: DataFrame) -> DataFrame:
    """Add ``text``: '<class_id> <cx> <cy> <w> <h>' at six decimals."""
    return df.withColumn(
        "text",
        F.concat_ws(" ", F.col("class_id").cast("string"), fixed6(F.col("cx")), fixed6(F.col("cy")),
                    fixed6(F.col("w")), fixed6(F.col("h"))),
    )


def build_label_files(lines: DataFrame, keys: tuple[str, ...] = ("image_id", "split")) -> DataFrame:
    """One label file body per image: lines ordered by (line_no, text), no final newline.

    Lines are first joined in chunks of consecutive line numbers, then the
    chunks of each image are joined in order, so no task assembles a hot
    image's whole body from single lines.  The shuffle by chunk is explicit,
    since lines that an earlier join put together by image would stay so.
    Images with a NULL ``text`` get no file.
    """
    keys = list(keys)
    tagged = lines.withColumn("_chunk", F.floor(F.col("line_no") / LABEL_CHUNK_LINES)).repartition(*keys, "_chunk")
    chunked = tagged.groupBy(*keys, "_chunk").agg(
        F.bool_or(F.col("text").isNull()).alias("_has_null"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]), "\n").alias("_part")
    )
    return chunked.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_part"))), lambda s: s["_part"]), "\n").alias("body"),
        F.bool_or("_has_null").alias("_has_null"),
    ).where(~F.col("_has_null")).drop("_has_null")


def image_status(attached: DataFrame) -> DataFrame:
    """Per split image: ok, or the first failure ('missing image', 'invalid box')."""
    bad_box = F.col("x1").isNull() | F.col("y1").isNull() | F.col("x2").isNull() | F.col("y2").isNull() \
        | F.col("cx").isNull() | F.col("cy").isNull() | F.col("w").isNull() | F.col("h").isNull()
    per_image = attached.groupBy("image_id", "split").agg(
        F.bool_or(F.col("missing")).alias("_missing"),
        F.bool_or(bad_box).alias("_bad_box"),
    )
    error = F.when(F.col("_missing"), "missing image").when(F.col("_bad_box"), "invalid box")
    return per_image.select("image_id", "split", error.isNull().alias("ok"), error.alias("error"))


def out_of_frame_boxes(annotations: DataFrame, sizes: DataFrame) -> DataFrame:
    """Boxes that are inverted, empty or extend past their image's frame."""
    sized = annotations.join(sizes.where(F.col("valid")).select("image_id", "img_w", "img_h"), "image_id")
    boxed = sized.where(F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull())
    problem = (
        F.when((F.col("x2") < F.col("x1")) | (F.col("y2") < F.col("y1")), "inverted")
        .when((F.col("x2") == F.col("x1")) | (F.col("y2") == F.col("y1")), "empty")
        .when((F.col("x1") < 0) | (F.col("y1") < 0) | (F.col("x2") > F.col("img_w")) | (F.col("y2") > F.col("img_h")), "outside")
    )
    return boxed.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "image_id", "line_no", "class_name", "problem", "img_w", "img_h"
    )


def image_label_coverage(objects: DataFrame, annotations: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Ids stored without annotations ('no_labels') or annotated without an image ('no_image')."""
    stored = objects.where((F.col("bucket") == bucket) & F.col("key").rlike(r"^images/[0-9]+\.png$")).select(
        F.regexp_extract("key", r"^images/([0-9]+)\.png$", 1).alias("image_id"),
        F.lit(True).alias("stored"), F.lit(False).alias("labelled"),
    )
    labelled = annotations.where(F.col("image_id") != "").select(
        "image_id", F.lit(False).alias("stored"), F.lit(True).alias("labelled")
    )
    both = stored.unionByName(labelled).groupBy("image_id").agg(
        F.bool_or("stored").alias("stored"), F.bool_or("labelled").alias("labelled")
    )
    return both.where(F.col("stored") != F.col("labelled")).select(
        "image_id", F.when(F.col("stored"), "no_labels").otherwise("no_image").alias("status")
    )


def class_balance_by_split(annotations: DataFrame, splits: DataFrame) -> DataFrame:
    """How each class's annotations and images divide between the splits."""
    from pyspark.sql import Window

    counts = annotations.join(splits, "image_id").groupBy("split", "class_name").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.count_distinct("image_id").alias("n_images"),
    )
    per_split = Window.partitionBy("split")
    return counts.withColumn("share", F.col("n_annotations") / F.sum("n_annotations").over(per_split))
