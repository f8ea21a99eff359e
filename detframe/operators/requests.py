"""Prediction requests: decode payloads, validate them, resolve stored images.

A request is decided by the first rule that applies, so every check is one
branch of an ordered ``when`` chain and bad input becomes a status row
instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.functions.binary import strict_base64_length
from detframe.functions.maps import header_value
from detframe.functions.text import DECIMAL_NUMBER
from detframe.schemas import DEFAULT_ALLOWED_BUCKETS, DEFAULT_THRESHOLD, MAX_IMAGE_BYTES

JSON_WHITESPACE = " \t\r\n"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def variant_field(v: Column, name: str) -> Column:
    """The raw JSON value at ``$.name`` (NULL when the key is absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_variant_object(v: Column) -> Column:
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def _threshold(v: Column) -> Column:
    raw = variant_field(v, "confidence_threshold")
    kind = variant_type(raw)
    text = F.trim(F.try_variant_get(raw, "$", "string"), F.lit(JSON_WHITESPACE))
    return (
        F.when(raw.isNull(), F.lit(DEFAULT_THRESHOLD))
        .when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(raw, "$", "double"))
        .when((kind == "STRING") & text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    )


def decode_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolve each payload into source, location, decoded size, type and threshold.

    Adds ``body_kind`` ('binary', 'object' or 'other') for the validation step.
    ``keep`` names further columns of the requests to return.
    """
    header_type = F.coalesce(header_value(F.col("headers"), "content-type"), F.lit("application/json"))
    binary = F.coalesce(F.col("is_base64"), F.lit(False)) & header_type.startswith("image/")
    trimmed = F.trim(F.col("body"), F.lit(JSON_WHITESPACE))
    staged = requests.withColumns({
        "_binary": binary,
        "_header_type": header_type,
        "_v": F.when(~binary, F.try_parse_json(trimmed)),
    }).withColumn("_object", F.coalesce(~F.col("_binary") & F.col("_v").isNotNull() & trimmed.startswith("{"), F.lit(False)))
    v = F.col("_v")
    has_ref = variant_field(v, "s3_bucket").isNotNull() & variant_field(v, "s3_key").isNotNull()
    inline = variant_field(v, "image_base64")
    has_inline = inline.isNotNull()
    inline_text = F.when(variant_type(inline) == "STRING", F.try_variant_get(inline, "$", "string"))
    payload_type = F.coalesce(F.try_variant_get(v, "$.content_type", "string"), F.lit("image/png"))
    source = (
        F.when(F.col("_binary"), "binary-body")
        .when(F.col("_object") & has_ref, "s3-reference")
        .when(F.col("_object") & has_inline, "json-base64")
    )
    return staged.select(
        "request_id",
        source.alias("source"),
        F.when(F.col("_object") & source.isNotNull(), payload_type).otherwise(F.col("_header_type")).alias("content_type"),
        F.when(source == "s3-reference", F.try_variant_get(v, "$.s3_bucket", "string")).alias("s3_bucket"),
        F.when(source == "s3-reference", F.try_variant_get(v, "$.s3_key", "string")).alias("s3_key"),
        F.when(F.col("_binary"), strict_base64_length(F.col("body")))
        .when(source == "json-base64", strict_base64_length(inline_text)).alias("decoded_bytes"),
        F.when(F.col("_binary"), F.lit(DEFAULT_THRESHOLD)).when(F.col("_object"), _threshold(v)).alias("threshold"),
        F.when(F.col("_binary"), "binary").when(F.col("_object"), "object").otherwise("other").alias("body_kind"),
        *keep,
    )


def resolve_image_refs(decoded: DataFrame, objects: DataFrame) -> DataFrame:
    """Stored-reference requests joined to their object: found, size, content type."""
    refs = decoded.where(F.col("source") == "s3-reference")
    stored = objects.select(F.col("bucket").alias("_b"), F.col("key").alias("_k"), F.col("size").alias("size"))
    joined = refs.join(stored, (F.col("s3_bucket") == F.col("_b")) & (F.col("s3_key") == F.col("_k")), "left")
    return joined.select("request_id", "s3_bucket", "s3_key", F.col("_b").isNotNull().alias("found"), "size",
                         "content_type")


def _outcome(status: int, error: str | None) -> Column:
    return F.struct(F.lit(status).cast("int").alias("status"), F.lit(error).cast("string").alias("error"))


def validate_requests(decoded: DataFrame, objects: DataFrame, allowed_buckets: list[str] | None = None,
                      max_bytes: int = MAX_IMAGE_BYTES) -> DataFrame:
    """Add ``status`` (200, 400 or 500) and ``error``; the first failing rule decides."""
    allowed = DEFAULT_ALLOWED_BUCKETS if allowed_buckets is None else allowed_buckets
    stored = objects.select(F.col("bucket").alias("_b"), F.col("key").alias("_k"), F.col("size").alias("_object_size"))
    ref = F.col("source") == "s3-reference"
    joined = decoded.join(stored, ref & (F.col("s3_bucket") == F.col("_b")) & (F.col("s3_key") == F.col("_k")), "left")
    thr = F.col("threshold")
    bad_threshold = thr.isNull() | F.isnan(thr) | (F.abs(thr) == F.lit(float("inf"))) | (thr < 0) | (thr > 1)
    bucket_ok = F.lit(True) if not allowed else F.coalesce(F.col("s3_bucket").isin(allowed), F.lit(False))
    found = F.col("_b").isNotNull()
    size = F.when(ref, F.col("_object_size")).otherwise(F.col("decoded_bytes"))
    rule = (
        F.when((F.col("body_kind") == "binary") & F.col("decoded_bytes").isNull(), _outcome(400, "body is not valid base64"))
        .when(F.col("body_kind") == "other", _outcome(400, "body must be a JSON object"))
        .when(bad_threshold, _outcome(400, "confidence_threshold must be a number between 0 and 1"))
        .when(F.col("source").isNull(), _outcome(400, "request has no image reference or image_base64"))
        .when(ref & ~bucket_ok, _outcome(400, "bucket is not allowed"))
        .when((F.col("source") == "json-base64") & F.col("decoded_bytes").isNull(), _outcome(400, "image_base64 is not valid base64"))
        .when(F.coalesce(size > max_bytes, F.lit(False)), _outcome(400, f"image is larger than {max_bytes} bytes"))
        .when(ref & ~found, _outcome(500, "referenced image not found"))
        .otherwise(_outcome(200, None))
    )
    return joined.withColumn("_rule", rule).select(
        *[c for c in decoded.columns],
        F.col("_rule.status").alias("status"),
        F.col("_rule.error").alias("error"),
    )
