"""Capture Spark execution metrics for a block of code using a temporary event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plans and task metrics of all executed queries, including checkpoints and writes."""

    plans: list[str] = field(default_factory=list)
    stages: int = 0
    rows_scanned: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_written: int = 0
    most_rows_in_a_task: int = 0
    most_memory_in_a_task: int = 0


@contextmanager
def recorded(spark: SparkSession, scratch: Path) -> Iterator[ExecutionMetrics]:
    """Yield an `ExecutionMetrics` that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(mkdtemp(dir=scratch))
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    log_location_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", *log_location_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = ExecutionMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    scan_metric_ids = set()
    for event in map(json.loads, (log_dir / "work").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            metrics.plans.append(event["physicalPlanDescription"])
            scan_metric_ids.update(_iter_scan_accumulator_ids(event["sparkPlanInfo"]))
        elif event["Event"] == "SparkListenerStageCompleted":
            metrics.stages += 1
        elif "Task Metrics" in event:
            accumulators = event["Task Info"]["Accumulables"]
            metrics.rows_scanned += sum(
                int(a["Update"]) for a in accumulators if a["ID"] in scan_metric_ids
            )
            metrics.rows_written += event["Task Metrics"]["Output Metrics"][
                "Records Written"
            ]
            _record_task_metrics(metrics, event["Task Metrics"])


def _record_task_metrics(metrics: ExecutionMetrics, task: dict) -> None:
    input_metrics = task["Input Metrics"]
    shuffle_read_metrics = task["Shuffle Read Metrics"]
    rows_read = (
        input_metrics["Records Read"] + shuffle_read_metrics["Total Records Read"]
    )
    metrics.rows_shuffled += task["Shuffle Write Metrics"]["Shuffle Records Written"]
    metrics.bytes_written += task["Output Metrics"]["Bytes Written"]
    metrics.most_rows_in_a_task = max(metrics.most_rows_in_a_task, rows_read)
    metrics.most_memory_in_a_task = max(
        metrics.most_memory_in_a_task, task["Peak Execution Memory"]
    )


def _iter_scan_accumulator_ids(node: dict) -> Iterator[int]:
    if node["nodeName"].startswith("Scan parquet"):
        row_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from (metric["accumulatorId"] for metric in row_metrics)
    for child in node["children"]:
        yield from _iter_scan_accumulator_ids(child)
