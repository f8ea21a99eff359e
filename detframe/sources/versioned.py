"""A table of image rows whose merges write only what they bring.

A version is a list of layers, the oldest first.  A layer is a folder with new
rows and the ids of the images whose earlier rows they replace.  Readers take
the newest version and leave out what a later layer replaces, so they see a
whole merge or none of it.  A version number can be published only once, so of
two merges at the same time the second adds its layer to the version of the
first.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.sources.files import _filesystem, write_text_file


def newest_version(root: str) -> tuple[int, list[str]]:
    """The number of the newest version and its layers; 0 and none if there is no table."""
    import pyarrow.fs as pafs

    fs, folder = _filesystem(f"{root}/_versions")
    found = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    newest = max((info.base_name for info in found if info.base_name.endswith(".json")), default=None)
    if newest is None:
        return 0, []
    with fs.open_input_stream(f"{folder}/{newest}") as fh:
        return int(newest.removesuffix(".json")), json.loads(fh.read())


def publish(spark: SparkSession, root: str, version: int, layers: list[str]) -> bool:
    """Make ``layers`` the given version, unless that number is taken.

    The file gets its name by a rename that does not overwrite, which Hadoop's
    file system does in one step.
    """
    draft = f"{root}/_versions/{uuid.uuid4().hex}.draft"
    write_text_file(draft, json.dumps(layers))
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    source, target = hadoop.Path(draft), hadoop.Path(f"{root}/_versions/{version:020d}.json")
    store = hadoop.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    try:
        store.rename(source, target, sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.toString():
            return False
        raise
    return True


def _write_layer(rows: DataFrame, root: str) -> str:
    folder = f"{root}/layers/{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/rows")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    written.select("image_id").distinct().write.parquet(f"{folder}/replaced")
    return folder


def create(df: DataFrame, root: str) -> None:
    """Write ``df`` as version 1 of a new table."""
    if not publish(df.sparkSession, root, 1, [_write_layer(df, root)]):
        raise FileExistsError(f"there is a table at {root}")


def read(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table's current version."""
    _, layers = newest_version(root)
    if not layers:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, (
        spark.read.schema(schema).parquet(f"{layer}/rows").withColumn("_layer", F.lit(n)) for n, layer in enumerate(layers)))
    if len(layers) > 1:
        replaced = reduce(DataFrame.unionByName, (
            spark.read.schema("image_id string").parquet(f"{layer}/replaced").select(
                F.col("image_id").alias("_replaced"), F.lit(n).alias("_by"))
            for n, layer in enumerate(layers) if n))
        rows = rows.join(replaced, (F.col("image_id") == F.col("_replaced")) & (F.col("_layer") < F.col("_by")), "left_anti")
    return rows.drop("_layer")


def replace_images(spark: SparkSession, root: str, increment: DataFrame, schema) -> DataFrame:
    """Replace every image the increment touches with the increment's rows.

    Writes the increment and its image ids, whatever the size of the table.
    Returns the new version.
    """
    layer = _write_layer(increment.select(*schema.fieldNames()), root)
    published = False
    while not published:
        version, layers = newest_version(root)
        published = publish(spark, root, version + 1, [*layers, layer])
    return read(spark, root, schema)
