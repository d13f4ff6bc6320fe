"""Collect Spark task metrics from an event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def collect_write_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run ``job`` and return (rows written, peak execution memory) per task that wrote rows."""
    return [
        (rows_written, metrics["Peak Execution Memory"])
        for metrics in collect_task_metrics(spark, log_dir, job)
        if (rows_written := metrics["Output Metrics"]["Records Written"])
    ]


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run ``job`` and return the metrics for each of its tasks."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = jvm.org.apache.spark.SparkConf(False)
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
