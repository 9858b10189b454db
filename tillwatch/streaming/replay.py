"""Replay recorded messages into a topic, for test runs and staged backfills."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_lookup
from tillwatch.session import unique_name
from tillwatch.sizing import broadcast_if_small
from tillwatch.sources.topics import FolderTopic


def replay_messages(
    recorded_messages: DataFrame, topic: FolderTopic, num_stages: int
) -> Iterator[int]:
    """Publish messages missing from `topic` in `num_stages` batch ranges, yielding after each."""
    published_offsets = broadcast_if_small(topic.snapshot().select("msg_offset"))
    unpublished = join_lookup(
        recorded_messages, published_offsets, ["msg_offset"], "left_anti"
    )
    min_batch_id, max_batch_id = unpublished.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    for stage in range(num_stages):
        if min_batch_id is not None:
            start, end = (
                min_batch_id + (max_batch_id - min_batch_id + 1) * i // num_stages
                for i in (stage, stage + 1)
            )
            messages = unpublished.filter(F.col("batch_id").between(start, end - 1))
            topic.publish_events(messages, unique_name("replay"))
        yield stage
