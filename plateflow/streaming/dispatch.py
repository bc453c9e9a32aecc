"""Streaming dispatch and scoring: nearest drivers and delivery-time predictions per batch."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plateflow.operators.matching import nearest_drivers
from plateflow.streaming.sinks import folder_per_batch, run


def start_nearest_driver_stream(pickups: DataFrame, drivers: DataFrame, out_path: str,
                                checkpoint: str, ties: str = "all",
                                trigger: dict | None = None) -> StreamingQuery:
    """Match arriving pickups to their nearest drivers and append the matches.

    The fleet positions are read once and frozen (checkpointed) before the stream
    starts, so every batch matches against the same snapshot. Each batch writes its own
    folder, so a replayed batch replaces its matches instead of repeating them.
    """
    fleet = drivers.checkpoint(eager=True)

    def transform(batch, batch_id):
        return nearest_drivers(batch, fleet, ties)
    writer = (pickups.writeStream.foreachBatch(folder_per_batch(out_path, transform))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def start_scoring_stream(model_path: str, deliveries: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Score arriving deliveries with the saved delivery-time model and append predictions.

    The model is loaded once before the stream starts. Rows missing a model input are
    skipped; rows without a recorded delivery time are scored too.
    """
    from plateflow.plans.delivery_time import scorable
    model = PipelineModel.load(model_path)
    scored = model.transform(scorable(deliveries)).select("order_id", "restaurant_id", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return run(writer, trigger)
