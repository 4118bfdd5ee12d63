"""Streaming ingest of landed store lines into a deduplicated sales table.

Store lines land as files in a landing folder, in landing order. The ingest
stream appends every order line to the sales table exactly once, with the
values of its earliest delivery, and survives stops and restarts:

- The table is partitioned by ``row_block`` (``row_id`` div :data:`ROW_BLOCK`).
  Each micro-batch is dealt to the tasks that write its blocks, once, and reduced
  there to the earliest delivery per ``row_id``, so an original and its redelivery
  landing in the same micro-batch resolve correctly.
- The ``row_id``s already in the table join in that step as the earliest of all,
  and lines they win are dropped. Only the blocks present in the batch are read,
  and only within the batch's ``row_id`` range, so the check costs the size of the
  batch and of the stored data it overlaps, not of the whole table.
- Because the check reads the table itself, a micro-batch replayed after a
  failure finds its rows already stored and appends nothing: the table is
  exactly-once without keeping every ``row_id`` in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

#: Row ids per partition folder of the sales table.
ROW_BLOCK = 1_000_000

#: Tasks that write new lines of one block.
BLOCK_WRITERS = 4

#: Partition column of the sales table.
BLOCK_COLUMN = "row_block"


def landing_stream(
    spark: SparkSession, landing_glob: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the Parquet files landing under ``landing_glob``, oldest
    first; ``files_per_trigger`` bounds the size of a micro-batch."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_glob)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (through Hadoop's file system API)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def new_lines(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The earliest delivery of each ``row_id`` of ``batch`` that is not in
    ``stored``, with its block, dealt to the tasks that write the blocks.

    Full rows are shuffled once.
    """
    landed = batch.withColumns({BLOCK_COLUMN: F.floor(F.col("row_id") / ROW_BLOCK), "_stored": F.lit(False)})
    if stored is not None:
        stored = stored.select("row_id", BLOCK_COLUMN, F.lit(True).alias("_stored"))
        landed = landed.unionByName(stored, allowMissingColumns=True)
    # A batch adds at most BLOCK_WRITERS files to each block it touches. Grouping
    # by these columns too keeps the rows where they are.
    writer = F.pmod(F.xxhash64("row_id"), F.lit(BLOCK_WRITERS))
    dealt = landed.withColumn("_writer", writer).repartition(BLOCK_COLUMN, "_writer")
    values = F.struct("_stored", *[c for c in batch.columns if c != "row_id"])
    first = F.min_by(values, F.struct(~F.col("_stored"), "loaded_at")).alias("_first")
    kept = dealt.groupBy(BLOCK_COLUMN, "_writer", "row_id").agg(first).where("not _first._stored")
    return kept.select(*["row_id" if c == "row_id" else f"_first.{c}" for c in batch.columns], BLOCK_COLUMN)


def append_new_lines(batch: DataFrame, table_path: str) -> None:
    """Append the order lines of ``batch`` whose ``row_id`` is not yet in the
    table at ``table_path`` (earliest delivery per ``row_id``)."""
    spark = batch.sparkSession
    stored = None
    if path_exists(spark, table_path):
        # One small row: the blocks the batch touches and its row_id range.
        span = batch.agg(
            F.collect_set(F.floor(F.col("row_id") / ROW_BLOCK)).alias("blocks"),
            F.min("row_id").alias("lo"),
            F.max("row_id").alias("hi"),
        ).first()
        # An explicit schema also reads a table folder that holds no
        # data file yet (after an empty first micro-batch). The range
        # filter lets Parquet statistics skip files and row groups.
        schema = StructType([*batch.schema.fields]).add(BLOCK_COLUMN, "long")
        stored = (
            spark.read.schema(schema)
            .parquet(table_path)
            .where(F.col(BLOCK_COLUMN).isin(span["blocks"] or []))
            .where(F.col("row_id").between(span["lo"], span["hi"]))
        )
    # Every stored line is written and read in full, so the smaller format pays.
    writer = new_lines(batch, stored).write.mode("append").option("compression", "zstd")
    writer.partitionBy(BLOCK_COLUMN).parquet(table_path)


def start_sales_ingest(
    lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest of a landing stream into the sales table.

    ``available_now`` processes everything landed so far and stops (for
    scheduled runs); otherwise the stream keeps running.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _epoch: append_new_lines(batch, table_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested sales table, without its partition column."""
    return spark.read.parquet(table_path).drop(BLOCK_COLUMN)
