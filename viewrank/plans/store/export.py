"""Export stored rankings to an online key-value store for low-latency serving."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.sources.files import read_table
from viewrank.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

LINE_END = "\r\n"


def redis_set_command() -> Column:
    """Encode a row's key and payload as a Redis (RESP) SET command, without the trailing CRLF.

    Each argument is prefixed with its byte length, so no escaping is needed.
    """
    lines = [F.lit("*3")]
    for argument in (F.lit("SET"), F.col("result_key"), F.col("payload")):
        lines += [
            F.concat(F.lit("$"), F.octet_length(argument).cast("string")),
            argument,
        ]
    return F.concat_ws(LINE_END, *lines)


def write_load_files(payloads: DataFrame, path: str) -> None:
    """Write `redis-cli --pipe` files to a new directory, loadable in any order or in parallel."""
    payloads.select(redis_set_command()).write.text(path, lineSep=LINE_END)


def export_load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored rankings as Redis bulk-load files and return the command for each key."""
    payloads = read_table(spark, data_dir, "stored_payloads")
    path = f"{output_dir or new_scratch_path(spark, 'export')}/load_files/{uuid.uuid4().hex}"
    write_load_files(payloads, path)
    logger.info("load files written to %s", path)
    return payloads.select("result_key", redis_set_command().alias("command"))
