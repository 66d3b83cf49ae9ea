"""Read input tables from a data directory using their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelhouse import schemas
from reelhouse.endpoints import ENDPOINTS, Endpoint
from reelhouse.functions.file_names import decode_path, percent_decode
from reelhouse.sinks.storage import Storage

# Limits the micro-batch size, which also bounds task skew caused by duplicates of one row.
FILES_PER_BATCH = 1000

# Repartition key that spreads scanned rows evenly for any data and is stable across task retries.
ROW_INDEX_COLUMN = "_metadata.row_index"

# Spark's partition directory name for null values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory, either a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_table_in_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning only if cores would be left idle."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores, ROW_INDEX_COLUMN)


def read_call_logs(spark: SparkSession, data_dir: str) -> dict[Endpoint, DataFrame]:
    """Read the archived calls for every endpoint."""
    return {
        endpoint: read_table(spark, data_dir, endpoint.table) for endpoint in ENDPOINTS
    }


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream one of the tables in ``schemas.TABLE_SCHEMAS`` as its files arrive in a directory.

    Files may be nested at any depth. A column missing from a file is filled from a
    ``<column>=<value>`` directory in its path, as written by ``partitionBy``. Spark's partition
    discovery would lock in the layout at stream start, when the directory may still be empty. A
    row that still lacks a required value fails the stream.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    df = (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(folder)
    )
    depth = Storage(spark, folder).absolute(folder).rstrip("/").count("/")
    path = F.col("_metadata.file_path")
    relative_path = F.regexp_replace(
        decode_path(path), rf"\A([^/]*/){{{depth + 1}}}", "/"
    )

    def fill_from_path(field: StructField) -> Column:
        raw_value = F.regexp_extract(relative_path, f"/{field.name}=([^/]+)/", 1)
        partition_value = F.when(
            ~raw_value.isin("", _HIVE_DEFAULT_PARTITION),
            percent_decode(raw_value).cast(field.dataType),
        )
        candidates = [
            field.name,
            F.when(path.contains(f"/{field.name}="), partition_value),
        ]
        if field.name in schemas.REQUIRED_COLUMNS[name]:
            candidates.append(F.raise_error(f"a row in {folder} has no {field.name}"))
        return F.coalesce(*candidates).alias(field.name)

    return df.select(*map(fill_from_path, df.schema))
