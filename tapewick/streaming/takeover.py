"""Resume ingestion of the trade log from a stopped consumer's saved offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tapewick import schemas
from tapewick.functions.times import LOCAL_ZONE, utc_now
from tapewick.operators import offsets
from tapewick.operators.matching import anti_join
from tapewick.operators.reconcile import RECORD_IDENTITY
from tapewick.operators.records import LOG_PARTITION, to_addressed
from tapewick.sources.scratch import literal_rows
from tapewick.sources.storage import Location
from tapewick.sources.table import ParquetTable
from tapewick.streaming import runner
from tapewick.streaming.ingest import NARROW_TRIGGER_SECONDS
from tapewick.streaming.runner import MicroBatch


def start_resumed_ingest(
    records_df: DataFrame,
    saved_offsets_df: DataFrame,
    table: ParquetTable,
    progress_table: ParquetTable,
    checkpoint: str,
    trigger_seconds: float | None = NARROW_TRIGGER_SECONDS,
    time_zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Start ingesting after the stopped consumer's last committed batch in each partition.

    Start positions are fixed by the first run on a checkpoint. Completed batches are recorded in
    `progress_table`, which has the schema of `saved_offsets_df` and continues its batch IDs. Saved
    positions never decrease. Files may arrive out of offset order, so a record below a saved position
    may not have been written yet. A later takeover with a new checkpoint therefore deduplicates such
    records against the table, avoiding both data loss and duplicates.
    """
    spark = records_df.sparkSession
    state_dir = Location(records_df.sparkSession, checkpoint) / "takeover"
    if not (state_dir / "first_batch_id").exists():
        _save_start_positions(state_dir, saved_offsets_df, progress_table.read())
    start_df, inherited_df = (
        spark.read.schema(schemas.POSITION).parquet(f"{state_dir}/{n}")
        for n in ("start", "inherited")
    )
    first_batch_id = int((state_dir / "first_batch_id").read_text())
    has_inherited = not inherited_df.isEmpty()
    # One offset per log partition, the same state Spark keeps for a Kafka source.
    max_offsets = _collect_positions(offsets.committed_positions(progress_table.read()))
    table.create()

    def write_batch(batch: MicroBatch) -> None:
        trades_df = to_addressed(batch.rows, time_zone)
        if has_inherited:
            possible_duplicates_df = to_addressed(
                offsets.filter_before_positions(batch.rows, inherited_df), time_zone
            )
            existing_df = table.read_with_lineage(
                table.partitions_of(possible_duplicates_df)
            )
            join_keys = [
                name
                for name in (*LOG_PARTITION, *RECORD_IDENTITY)
                if name in existing_df.columns
            ]
            trades_df = anti_join(
                trades_df,
                existing_df.filter(col("commit_id") != batch.commit.id),
                join_keys,
            )
        table.append(trades_df, batch.commit)
        end_offsets = _collect_positions(offsets.end_positions(batch.rows))
        if advanced := {
            key: end
            for key, end in end_offsets.items()
            if key not in max_offsets or end > max_offsets[key]
        }:
            progress_rows = [
                (first_batch_id + batch.id, *key, end, utc_now(), True)
                for key, end in advanced.items()
            ]
            progress_table.append(
                literal_rows(spark, progress_rows, schemas.SAVED_OFFSET).coalesce(1)
            )
            max_offsets.update(advanced)

    return runner.for_each_batch(
        offsets.filter_from_positions(records_df, start_df),
        write_batch,
        checkpoint,
        trigger_seconds,
    )


def _save_start_positions(
    state_dir: Location, saved_offsets_df: DataFrame, progress_df: DataFrame
) -> None:
    """Save the committed positions of the stopped consumer and earlier takeovers. The batch ID is written last."""
    for name, batches_df in (("start", saved_offsets_df), ("inherited", progress_df)):
        offsets.committed_positions(batches_df).write.mode("overwrite").parquet(
            f"{state_dir}/{name}"
        )
    next_id = coalesce(F.max("batch_id") + 1, lit(0))
    (state_dir / "first_batch_id").write_text(
        str(saved_offsets_df.unionByName(progress_df).agg(next_id).first()[0])
    )


def _collect_positions(positions_df: DataFrame) -> dict[tuple[str, int], int]:
    return {
        (row.topic, row.log_partition): row.position for row in positions_df.collect()
    }
