"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.files import HadoopFileSystem

LOG_RECORD_SCHEMA = (
    "log_partition bigint, log_offset bigint, appended_at timestamp, value binary"
)

SCHEMAS = {
    "feed_frames": "frame_seq bigint, received_at timestamp, event string, data string",
    "input_log": LOG_RECORD_SCHEMA,
    "processed_log": LOG_RECORD_SCHEMA,
    "page_events": (
        "arrival_seq bigint, arrived_at timestamp, created_ts timestamp, domain string, "
        "user_id string, user_name string, is_bot boolean, page_id string, page_title string"
    ),
    "api_requests": (
        "request_id bigint, requested_at timestamp, endpoint string, path_key string, "
        "lookback_hours int, now_text string"
    ),
    "stored_user_pages": "user_id string, page_id string, page_title string, domain string, is_bot boolean",
    "stored_pages": "page_id string, domain string, page_title string",
    "stored_domains": "domain string, created_at timestamp, page_id string",
    "hourly_count_writes": "batch_id bigint, hour_window_start timestamp, domain string, page_count int",
}

# Micro-batch size in bytes for processing a file backlog. This bounds how much a batch caches, shuffles
# and reprocesses after a failure. The default scales with the number of shuffle partitions.
BATCH_BYTES_SETTING = "spark.pagetide.batchBytes"
_BATCH_BYTES_PER_PARTITION = 256 * 2**20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_parquet_as_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet path with the schema of ``table``. Raise on missing columns, which would read as null."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [name for name in df.columns if name not in actual_columns]:
        raise ValueError(
            f"{path} does not hold {table}: it lacks {', '.join(missing_columns)}"
        )
    return df


def page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed events, one row per delivery. The unique ``arrival_seq`` defines their order."""
    return read_table(spark, data_dir, "page_events")


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes."""
    default_bytes = _BATCH_BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def stream_messages(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first. Each batch contains at least one file."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    )
    if not HadoopFileSystem(spark, path).is_file(path):
        return reader.parquet(path)
    # The file source accepts only directories and globs, so match a single file with a glob.
    parent_dir, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


def stream_frames(spark: SparkSession, path: str) -> DataFrame:
    """Stream captured frames of the event feed."""
    return stream_messages(spark, path, SCHEMAS["feed_frames"])
