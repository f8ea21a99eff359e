"""Fixed schemas, class dictionaries and defaults shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The five object classes the detector is trained on, in class-id order.
DETECTION_CLASSES = ["Car", "Pedestrian", "Cyclist", "Van", "Truck"]

# Class name -> class id used in exported label files and in the manifest.
CLASS_IDS = {"Car": 0, "Pedestrian": 1, "Cyclist": 2, "Van": 3, "Truck": 4}

# The fifteen fields of a label line after the class name, in file order.
LABEL_FIELDS = [
    "truncated", "occluded", "alpha", "x1", "y1", "x2", "y2",
    "height", "width", "length", "x", "y", "z", "rotation_y",
]

LABEL_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

ANNOTATION_SCHEMA = T.StructType(
    [T.StructField("image_id", T.StringType()), T.StructField("class_name", T.StringType())]
    + [T.StructField(f, T.IntegerType() if f == "occluded" else T.FloatType()) for f in LABEL_FIELDS]
    + [
        T.StructField("bbox_width", T.FloatType()),
        T.StructField("bbox_height", T.FloatType()),
        T.StructField("bbox_area", T.FloatType()),
        T.StructField("center_x_pixels", T.DoubleType()),
        T.StructField("center_y_pixels", T.DoubleType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

ANNOTATION_COLUMNS = [f.name for f in ANNOTATION_SCHEMA.fields]

DETECTION_TYPE = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
])

DETECTIONS_TYPE = T.ArrayType(DETECTION_TYPE)

# Request handling defaults.
DEFAULT_THRESHOLD = 0.7
MODEL_CONFIDENCE_FLOOR = 0.25
MAX_IMAGE_BYTES = 6_000_000
DEFAULT_ALLOWED_BUCKETS = ["detector-input"]

# Storage layout of the raw zone.
RAW_BUCKET = "lake-raw"
INPUT_BUCKET = "detector-input"
