"""Collect per-task shuffle, output and memory metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Metrics for one task: shuffle records read, records written and peak execution memory."""

    shuffled_in: int
    written: int
    peak_bytes: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Record metrics for tasks run within the context. The yielded list is populated on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
        tasks += [
            _parse_task_metrics(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        ]


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
    )
