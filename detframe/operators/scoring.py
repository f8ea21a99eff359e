"""Scoring images with a user-supplied detector, and shaping its raw output.

A detector is supplied as a factory ``load_model() -> predict`` where
``predict(list[bytes]) -> list[dict]`` returns, per image, ``boxes`` (lists
of four pixel coordinates), ``scores`` and ``class_ids``; it may raise for
an image it cannot decode.  The factory runs once per Python worker (the
model is cached in the worker process), images are scored in Arrow batches,
and a failing image becomes an ``error`` on its own row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detframe.schemas import CLASS_IDS, DETECTION_TYPE, MODEL_CONFIDENCE_FLOOR

_MODELS: dict = {}

SCORE_FIELDS = [
    T.StructField("boxes", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("class_ids", T.ArrayType(T.IntegerType())),
    T.StructField("error", T.StringType()),
]


def _model(load_model: Callable, model_id: str):
    # Tasks unpickle a fresh copy of the factory, so the model is kept by id to
    # load it once per Python worker rather than once per task.
    if model_id not in _MODELS:
        _MODELS.clear()
        _MODELS[model_id] = load_model()
    return _MODELS[model_id]


def _floor(result: dict, min_conf: float) -> tuple[list, list, list]:
    if not len(result.get("boxes", [])) == len(result.get("scores", [])) == len(result.get("class_ids", [])):
        raise ValueError("boxes, scores and class ids differ in number")
    keep = [i for i, s in enumerate(result.get("scores", [])) if s is not None and s >= min_conf]
    boxes = [[float(v) for v in result["boxes"][i]] for i in keep]
    return boxes, [float(result["scores"][i]) for i in keep], [int(result["class_ids"][i]) for i in keep]


def score_images(df: DataFrame, load_model: Callable, min_conf: float = MODEL_CONFIDENCE_FLOOR,
                 content_col: str = "content", model_id: str | None = None) -> DataFrame:
    """Add ``boxes``, ``scores``, ``class_ids`` (confidence >= ``min_conf``) and ``error``.

    Workers keep a loaded model for later tasks with the same ``model_id``; by
    default each call has its own.  A result that is malformed, or missing for
    an image, becomes an ``error`` on that row.
    """
    model_id = model_id or uuid.uuid4().hex
    schema = T.StructType(df.schema.fields + SCORE_FIELDS)

    def predict(batches):
        import pyarrow as pa

        model = _model(load_model, model_id)
        arrow_schema = None
        for batch in batches:
            images = batch.column(content_col).to_pylist()
            try:
                results = [(_floor(r, min_conf), None) for _, r in zip(images, model(images), strict=True)]
            except Exception:
                results = []
                for image in images:
                    try:
                        (result,) = model([image])
                        results.append((_floor(result, min_conf), None))
                    except Exception as exc:
                        results.append((None, f"{type(exc).__name__}: {exc}"))
            cols = {"boxes": [], "scores": [], "class_ids": [], "error": []}
            for result, error in results:
                if result is None:
                    for k in ("boxes", "scores", "class_ids"):
                        cols[k].append(None)
                else:
                    b, s, c = result
                    cols["boxes"].append(b)
                    cols["scores"].append(s)
                    cols["class_ids"].append(c)
                cols["error"].append(error)
            if arrow_schema is None:
                arrow_schema = pa.schema([
                    ("boxes", pa.list_(pa.list_(pa.float64()))), ("scores", pa.list_(pa.float64())),
                    ("class_ids", pa.list_(pa.int32())), ("error", pa.string())])
            extra = [pa.array(cols[f.name], arrow_schema.field(f.name).type) for f in arrow_schema]
            yield pa.RecordBatch.from_arrays(list(batch.columns) + extra, names=list(batch.schema.names) + arrow_schema.names)

    return df.mapInArrow(predict, schema)


def assemble_detections(df: DataFrame, names: dict[int, str] | None = None) -> DataFrame:
    """Zip boxes, scores and class ids into detections; boxes rounded to two places.

    Class names come from ``names`` (id -> name), falling back to the id as
    text; no boxes give an empty list.
    """
    names = names or {v: k for k, v in CLASS_IDS.items()}
    lookup = F.create_map(*[x for cid, n in names.items() for x in (F.lit(cid), F.lit(n))])
    zipped = F.arrays_zip(F.col("boxes").alias("b"), F.col("scores").alias("s"), F.col("class_ids").alias("c"))
    dets = F.transform(F.coalesce(zipped, F.array()), lambda z: F.struct(
        z["c"].alias("class_id"),
        F.coalesce(F.try_element_at(lookup, z["c"]), z["c"].cast("string")).alias("class_name"),
        z["s"].alias("confidence"),
        F.transform(z["b"], lambda v: F.rint(v * 100) / 100).alias("bbox"),
    ).cast(DETECTION_TYPE))
    return df.withColumn("detections", F.when(F.col("error").isNull(), dets))
