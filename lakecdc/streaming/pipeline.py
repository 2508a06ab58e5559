"""The change-data-capture pipeline as one call: topic -> decode -> flatten -> sink.

``env="dev"`` prints the flattened after images of each micro-batch (no checkpoint);
``env="prod"`` upserts into a lake table with a checkpoint. Any other value is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecdc.operators.envelope import decode_changes
from lakecdc.operators.merge import DELETED, UpsertPolicy, change_rows, latest_per_key
from lakecdc.schemas import DEFAULT_TOPIC, REPORT_COLUMNS
from lakecdc.sources.change_topic import for_topic
from lakecdc.streaming.topic_to_lake import start_console, start_topic_to_lake
from lakecdc.table.daily_commits import DailyCommits
from lakecdc.table.lake_table import LakeTable


def format_batch_writer(fmt: str, path: str, options: dict | None = None, mode: str = "append",
                        policy: UpsertPolicy = UpsertPolicy(), delete_flag: str | None = None):
    """A foreachBatch callback writing each micro-batch's per-key winners with a table format
    installed on the cluster (its own upsert options passed through as flat option names).

    A policy that applies deletes needs ``delete_flag``, the boolean column by which the format
    recognises rows to delete; deleted keys are then written with it set.
    """
    if policy.deletes == "apply" and not delete_flag:
        raise ValueError("applying deletes needs the format's delete_flag column")
    opts = dict(options or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(change_rows(decode_changes(batch), policy), policy.identity)
        flag = [F.col(DELETED).alias(delete_flag)] if delete_flag else []
        rows.select(*REPORT_COLUMNS, *flag).write.format(fmt).options(**opts).mode(mode).save(path)
    return write


def cdc_pipeline(messages: DataFrame, env: str, *,
                 table: LakeTable | DailyCommits | Callable[[DataFrame, int], None] | None = None,
                 checkpoint: str | None = None, query_name: str = "bus_status_cdc",
                 topic: str | None = DEFAULT_TOPIC, console_format: str = "console",
                 available_now: bool = False, quarantine_path: str | None = None,
                 upsert_parallelism: int | None = None) -> StreamingQuery:
    """Start the pipeline for ``env``: "dev" (console, no checkpoint) or "prod" (upsert into
    a lake table, or into an installed table format through :func:`format_batch_writer`).
    ``upsert_parallelism`` is the number of tasks that merge a batch, by default the session's shuffle partitions."""
    if env == "dev":
        return start_console(messages, topic=topic, fmt=console_format, query_name=query_name)
    if env == "prod":
        if table is None or checkpoint is None:
            raise ValueError("the prod pipeline needs a lake table and a checkpoint folder")
        return start_topic_to_lake(for_topic(messages, None), table, checkpoint, query_name=query_name,
                                   topic=topic, available_now=available_now, quarantine_path=quarantine_path,
                                   merge_partitions=upsert_parallelism)
    raise ValueError(f"unknown environment {env!r}: expected 'dev' or 'prod'")
