"""Structured Streaming versions of the ingest, tagging and loading jobs.

Sources are folders of Parquet files read with declared schemas. Progress lives in
each query's checkpoint folder, so a stopped query restarts where it left off:

* Appending sinks use the file sink, which commits each micro-batch exactly once
  through its metadata log, so a restart adds no second copy.
* Running counts and catalogs are rebuilt in ``foreachBatch`` and published whole with
  :func:`cleanstar.sinks.publish.publish`; replaying a batch publishes the same content again.
* The rescheduling star is updated in place, only where a batch changes it.

``available_now`` processes everything present and stops, which is how scheduled
incremental runs and the tests use these jobs; without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cleanstar.operators import dimensions
from cleanstar.plans import purchases as pjob
from cleanstar.plans import rescheduling as rjob
from cleanstar.schemas import HISTORY, PURCHASE_LINES
from cleanstar.sinks.publish import publish, read_published, read_published_unit
from cleanstar.sources import read_input
from cleanstar.sources.tables import table_path
from cleanstar.streaming import star

COUNTS_TABLE = "conteo_diario"


def stream_files(
    spark: SparkSession, folder: str, schema, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def append_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once per micro-batch."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def ingest_history(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every history row arriving as files to ``target``; repeated source rows stay repeated."""
    stream = stream_files(spark, source_dir, HISTORY, pattern, max_files_per_trigger)
    return append_stream(stream, target, checkpoint, available_now)


def tag_purchase_stream(
    spark: SparkSession,
    source_dir: str,
    vocab: pjob.Vocabularies,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Tag arriving purchase lines with their concepts and append them to ``target``.

    Vocabularies of any size work: each micro-batch is tagged as a table of its own and
    written to a folder named by its id, which a replay of the batch overwrites.
    """
    lines = stream_files(spark, source_dir, PURCHASE_LINES, pattern, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = pjob.tag_concepts(batch, vocab)
        columns = ["solicitud_item_id", "numero_ot", pjob.REASON_CONCEPT, pjob.ITEM_CONCEPT]
        tagged.select(*columns).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    return _run(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def daily_counts(
    spark: SparkSession,
    source_dir: str,
    target_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of maintenance-order rows per site and start day, late rows included.

    No watermark: a late row still updates its day. The state holds one counter per
    (site, day); each micro-batch publishes the complete current counts.
    """
    history = stream_files(spark, source_dir, HISTORY, pattern, max_files_per_trigger)
    kept = history.where(F.col("numero_otm").startswith(rjob.MAINTENANCE_PREFIX) & F.col("fecha_inicio").isNotNull())
    counts = kept.groupBy("nombre_faena", F.to_date("fecha_inicio").alias("dia")).agg(
        F.count(F.lit(1)).alias("filas")
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        publish(batch.sparkSession, target_root, {COUNTS_TABLE: batch})

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def purchase_catalog_stream(
    spark: SparkSession,
    source_dir: str,
    vocab: pjob.Vocabularies,
    target_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep both purchase catalogs current as lines arrive.

    Each micro-batch standardizes its distinct text pairs, unions the concepts with
    the published catalogs (bounded by the vocabularies) and republishes both with
    ids renumbered in code-point order.
    """
    lines = stream_files(spark, source_dir, PURCHASE_LINES, pattern, max_files_per_trigger)

    def write(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        tagged = pjob.tag_pairs(pjob.purchase_extract(batch), vocab)
        tables = {}
        for table, concept, desc in (
            (pjob.REASON_CATALOG, pjob.REASON_CONCEPT, pjob.REASON_CATALOG_DESC),
            (pjob.ITEM_CATALOG, pjob.ITEM_CONCEPT, pjob.ITEM_CATALOG_DESC),
        ):
            seen = tagged.select(F.col(concept).alias(desc))
            current = read_published(session, target_root, table)
            if current is not None:
                seen = seen.unionByName(current.select(desc))
            terms = vocab.reasons if concept == pjob.REASON_CONCEPT else vocab.items
            tables[table] = dimensions.sorted_catalog(seen, desc, "id", desc, pjob.vocabulary_bound(terms))
        publish(session, target_root, tables)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def rescheduling_stream(
    spark: SparkSession,
    source_dir: str,
    work_orders: DataFrame,
    target_root: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the reason dimension and the fact current while history rows arrive.

    Each batch adds its rows to the tables that :mod:`cleanstar.streaming.star` keeps under
    ``target_root``; read the result with :func:`cleanstar.streaming.star.current_star`.
    """
    history = stream_files(spark, source_dir, HISTORY, pattern, max_files_per_trigger)
    star.create_tables(spark, target_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        star.add_batch(batch, batch_id, work_orders, target_root)

    writer = history.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


# Queries over a data folder: each runs the stream to the end, restarts it once on the
# same checkpoint (which must add nothing), and returns the resulting table.


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    from cleanstar.session import scratch_dir

    root = scratch_dir(spark, label)
    return f"{root}/target", f"{root}/checkpoint"


def _table_files(data_dir: str, name: str) -> str:
    """A table's path as a pattern, which a stream reads alike for one file and for a folder of part files."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def history_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows ingested as a stream, after a stop and restart."""
    target, checkpoint = _folders(spark, "history-ingest")
    for _ in range(2):
        ingest_history(spark, _table_files(data_dir, "historico_ot"), target, checkpoint)
    return spark.read.schema(HISTORY).parquet(target).select(*HISTORY.fieldNames())


def purchase_stream_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines tagged as a stream, after a stop and restart."""
    vocab = pjob.load_vocabularies(read_input(spark, data_dir, "terminos"), read_input(spark, data_dir, "abreviaturas"))
    target, checkpoint = _folders(spark, "purchase-tagging")
    for _ in range(2):
        tag_purchase_stream(spark, _table_files(data_dir, "solicitud_items"), vocab, target, checkpoint)
    return spark.read.parquet(target).select("solicitud_item_id", "numero_ot", pjob.REASON_CONCEPT, pjob.ITEM_CONCEPT)


def streaming_daily_reschedule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maintenance-order row counts per site, kept by a stream."""
    target, checkpoint = _folders(spark, "daily-counts")
    for _ in range(2):
        daily_counts(spark, _table_files(data_dir, "historico_ot"), target, checkpoint)
    return read_published(spark, target, COUNTS_TABLE)


def streaming_purchase_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both purchase catalogs kept current by a stream."""
    vocab = pjob.load_vocabularies(read_input(spark, data_dir, "terminos"), read_input(spark, data_dir, "abreviaturas"))
    target, checkpoint = _folders(spark, "catalog-stream")
    for _ in range(2):
        purchase_catalog_stream(spark, _table_files(data_dir, "solicitud_items"), vocab, target, checkpoint)
    return pjob.catalogs_long(
        *read_published_unit(spark, target, [pjob.REASON_CATALOG, pjob.ITEM_CATALOG])
    )


def streaming_rescheduling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rescheduling fact kept current by a stream over the history files."""
    target, checkpoint = _folders(spark, "rescheduling-stream")
    work_orders = read_input(spark, data_dir, "orden_man")
    for _ in range(2):
        rescheduling_stream(spark, _table_files(data_dir, "historico_ot"), work_orders, target, checkpoint)
    return star.current_star(spark, target)[1]
