"""Incremental maintenance of supervised frames from a stream of readings."""

from pyspark.sql import DataFrame

from modelyard.jobs.frames import frame_table
from modelyard.operators.frame_updates import compute_frame_changes
from modelyard.operators.framing import prepare_frame
from modelyard.operators.series import SeriesLayout
from modelyard.runtime.scratch import Scratch, materialize
from modelyard.storage.table import Table, partition_by_week
from modelyard.streaming.sinks import append_once, run_stream


def keep_frame(
    readings: DataFrame, layout: SeriesLayout, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``<output>/frame`` as the supervised frame of all readings streamed so far.

    A late reading can change filled values arbitrarily far back, so readings are stored in ``<output>/readings``,
    partitioned by week. In operator state, a high-volume series would be a single entry that grows without bound.
    """
    readings, layout = layout.keyed(readings)
    readings_table = Table(
        readings.sparkSession,
        f"{output}/readings",
        [*layout.keys, *layout.order],
        partition_by_week(layout.time),
    )
    output_table = frame_table(readings.sparkSession, output, layout)

    def process_batch(new_readings: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch so that each pass does not re-read it from the streaming source.
        new_readings = materialize(new_readings)
        append_once(readings_table, new_readings, batch_id)
        if output_table.exists():
            with Scratch(output_table.spark) as scratch:
                output_table.upsert(
                    compute_frame_changes(
                        output_table.scan(),
                        readings_table.scan(),
                        new_readings,
                        layout,
                        scratch,
                    )
                )
        else:
            output_table.replace(prepare_frame(readings_table.read(), layout))

    return run_stream(layout.dated(readings), process_batch, output_table, interval)
