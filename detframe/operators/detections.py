"""Model output: normalize any response shape, threshold, summarize, draw.

Everything here is a per-row expression over arrays (``transform``,
``filter``, ``aggregate``), so it runs without a shuffle; only the per-day
counts aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.functions.formatting import one_decimal_exact
from detframe.operators.requests import is_variant_object, variant_field, variant_type
from detframe.schemas import CLASS_IDS, DETECTION_TYPE

# Summary wording of the prediction API (Spanish, as returned to clients).
SUMMARY_PREFIX = "Detectados: "
SUMMARY_NONE = "0 objetos"
SUMMARY_THRESHOLD = " con confianza >"

INTEGRAL_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def parsed_response(response: Column) -> Column:
    return F.try_parse_json(response)


def detection_list(response: Column, parsed: Column | None = None) -> Column:
    """The raw list of a response: itself when an array, else 'detections', else 'predictions'.

    ``parsed`` is the response already parsed to a variant, when the caller
    parses it once for several uses.
    """
    v = parsed if parsed is not None else F.try_parse_json(response)
    return F.coalesce(
        F.try_variant_get(v, "$", "array<variant>"),
        F.try_variant_get(v, "$.detections", "array<variant>"),
        F.try_variant_get(v, "$.predictions", "array<variant>"),
        F.try_variant_get(F.parse_json(F.lit("[]")), "$", "array<variant>"),
    )


def _detection(e: Column) -> Column:
    cls = variant_field(e, "class")
    class_id = F.coalesce(
        F.try_variant_get(e, "$.class_id", "int"),
        F.when(F.coalesce(variant_type(cls).rlike(INTEGRAL_VARIANT), F.lit(False)), F.try_variant_get(cls, "$", "int")),
    )
    name = F.coalesce(F.try_variant_get(e, "$.class_name", "string"), F.try_variant_get(cls, "$", "string"), F.lit("Unknown"))
    confidence = F.coalesce(F.try_variant_get(e, "$.confidence", "double"), F.try_variant_get(e, "$.score", "double"), F.lit(0.0))
    bbox = F.try_variant_get(e, "$.bbox", "array<double>")
    return F.struct(class_id.cast("int").alias("class_id"), name.alias("class_name"),
                    confidence.cast("double").alias("confidence"), bbox.alias("bbox")).cast(DETECTION_TYPE)


def normalize_detections(responses: DataFrame, response_col: str = "response", parsed_col: str | None = None) -> DataFrame:
    """Add ``detections`` (uniform structs, in order) and ``n``."""
    raw = detection_list(F.col(response_col), F.col(parsed_col) if parsed_col else None)
    dets = F.transform(F.filter(raw, lambda e: is_variant_object(e)), _detection)
    return responses.withColumn("detections", dets).withColumn("n", F.size("detections"))


def has_error_key(response: Column, parsed: Column | None = None) -> Column:
    v = parsed if parsed is not None else F.try_parse_json(response)
    return F.coalesce(is_variant_object(v) & variant_field(v, "error").isNotNull(), F.lit(False))


def filter_confidence(df: DataFrame, threshold_col: str = "threshold", detections_col: str = "detections") -> DataFrame:
    """Add ``kept``: detections with confidence >= the row's threshold, in order."""
    kept = F.filter(F.col(detections_col), lambda d: d["confidence"] >= F.col(threshold_col))
    return df.withColumn("kept", kept).withColumn("n_kept", F.size("kept"))


def summary_text(kept: Column, threshold: Column) -> Column:
    """'Detectados: <n> <class>, ... con confianza ><t>' with classes in code-point order."""
    names = F.array_sort(F.array_distinct(F.transform(kept, lambda d: d["class_name"])))
    parts = F.transform(
        names, lambda n: F.concat(F.size(F.filter(kept, lambda d: d["class_name"] == n)).cast("string"), F.lit(" "), n)
    )
    listed = F.when(F.size(kept) > 0, F.array_join(parts, ", ")).otherwise(F.lit(SUMMARY_NONE))
    return F.concat(F.lit(SUMMARY_PREFIX), listed, F.lit(SUMMARY_THRESHOLD), one_decimal_exact(threshold))


def summarize_detections(df: DataFrame, kept_col: str = "kept", threshold_col: str = "threshold") -> DataFrame:
    return df.withColumn("summary", summary_text(F.col(kept_col), F.col(threshold_col))).withColumn(
        "count", F.size(kept_col).cast("int"))


def class_counts(kept: DataFrame, day_col: str = "day") -> DataFrame:
    """Kept detections per day and class name."""
    exploded = kept.select(day_col, F.explode("kept").alias("d"))
    return exploded.groupBy(day_col, F.col("d.class_name").alias("class_name")).agg(F.count(F.lit(1)).alias("n"))


def _first_number(obj: Column, names: list[str]) -> Column:
    return F.coalesce(*[F.try_variant_get(obj, f"$.{n}", "double") for n in names])


def canonical_boxes(responses: DataFrame, response_col: str = "response") -> DataFrame:
    """One row per detection with a usable corner box (x1, y1, x2, y2), keyed by position."""
    listed = responses.select("*", F.posexplode(detection_list(F.col(response_col))).alias("pos", "_e"))
    e = F.col("_e")
    bbox_arr = F.try_variant_get(e, "$.bbox", "array<variant>")
    from_array = [F.try_variant_get(F.get(bbox_arr, i), "$", "double") for i in range(4)]
    holders = [variant_field(e, n) for n in ("bbox", "box", "bounding_box")]
    holder = F.coalesce(*[F.when(is_variant_object(h), h) for h in holders])
    from_object = [
        _first_number(holder, ["xmin", "x_min", "left", "x1"]),
        _first_number(holder, ["ymin", "y_min", "top", "y1"]),
        _first_number(holder, ["xmax", "x_max", "right", "x2"]),
        _first_number(holder, ["ymax", "y_max", "bottom", "y2"]),
    ]
    use_array = F.coalesce(F.size(bbox_arr) >= 4, F.lit(False))
    coords = {name: F.when(use_array, a).otherwise(o) for name, a, o in zip(("x1", "y1", "x2", "y2"), from_array, from_object)}
    boxed = listed.where(is_variant_object(e)).withColumns(coords)
    usable = F.lit(True)
    for c in ("x1", "y1", "x2", "y2"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return boxed.where(usable)


def to_pixel_boxes(boxes: DataFrame) -> DataFrame:
    """Scale normalized boxes by the image size, enforce a 1-pixel minimum, add a label.

    ``boxes`` carries ``_e`` (the raw detection), the corner box, ``img_w`` and ``img_h``.
    """
    normalized = F.greatest(F.abs("x1"), F.abs("y1"), F.abs("x2"), F.abs("y2")) <= 1
    sx = F.when(normalized, F.col("img_w").cast("double")).otherwise(F.lit(1.0))
    sy = F.when(normalized, F.col("img_h").cast("double")).otherwise(F.lit(1.0))
    e = F.col("_e")
    name = F.coalesce(F.try_variant_get(e, "$.class_name", "string"), F.try_variant_get(e, "$.class", "string"), F.lit("Object"))
    confidence = F.coalesce(F.try_variant_get(e, "$.confidence", "double"), F.try_variant_get(e, "$.score", "double"), F.lit(0.0))
    percent = F.floor(confidence * 100 + F.lit(0.5)).cast("bigint").cast("string")
    scaled = boxes.withColumns({"x1": F.col("x1") * sx, "y1": F.col("y1") * sy, "x2": F.col("x2") * sx, "y2": F.col("y2") * sy})
    return scaled.withColumns({
        "box_w": F.greatest(F.lit(1.0), F.col("x2") - F.col("x1")),
        "box_h": F.greatest(F.lit(1.0), F.col("y2") - F.col("y1")),
        "label": F.concat(name, F.lit(" "), percent, F.lit("%")),
    })


def known_class(e: Column, class_ids: dict[str, int] | None = None) -> Column:
    """A raw detection's class name if it is a detection class, else the name of its class id, else null."""
    class_ids = class_ids or CLASS_IDS
    names = F.create_map(*[F.lit(part) for name, number in class_ids.items() for part in (number, name)])
    read = _detection(e)
    return F.when(read["class_name"].isin(list(class_ids)), read["class_name"]).otherwise(
        F.try_element_at(names, read["class_id"]))


def confident_boxes(answers: DataFrame, min_confidence: float, class_ids: dict[str, int] | None = None) -> DataFrame:
    """Pixel boxes of the detections in ``response`` that are confident, finite and of a known class.

    ``answers`` also has the image's ``img_w`` and ``img_h``; its columns are kept, with
    ``pos``, ``class_name``, ``confidence`` and the box added.
    """
    found = canonical_boxes(answers).withColumns({
        "class_name": known_class(F.col("_e"), class_ids), "confidence": _detection(F.col("_e"))["confidence"]})
    read = ["x1", "y1", "x2", "y2", "class_name", "confidence"]
    # The generator has each value read once from the response; later filters would repeat the reading.
    boxes = to_pixel_boxes(found.select(*[name for name in found.columns if name not in read], F.inline(F.array(F.struct(*read)))))
    finite = F.greatest(*[F.abs(side) for side in ("x1", "y1", "x2", "y2")]) < float("inf")
    return boxes.where((F.col("confidence") >= min_confidence) & F.col("class_name").isNotNull() & finite).drop(
        "_e", "response", "label", "box_w", "box_h")
