"""Capture the Spark event log within a ``with`` block to inspect executed jobs, plans and task metrics."""

import json
from collections import Counter, defaultdict
from contextlib import contextmanager


class SparkEventLog(list):
    def of_kind(self, suffix):
        return [event for event in self if event["Event"].endswith(suffix)]

    def n_jobs(self):
        return len(self.of_kind("JobStart"))

    def plans(self):
        """Return the physical plan of each action, including adaptive query execution (AQE) updates."""
        return [
            event["physicalPlanDescription"]
            for event in self
            if "physicalPlanDescription" in event
        ]

    def shuffled_rows_by_stage(self):
        """Return the number of shuffle records read by each task, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for task in self.of_kind("TaskEnd"):
            counts_by_stage[task["Stage ID"]].append(
                _get_task_metric(task, "Shuffle Read Metrics", "Total Records Read")
            )
        return list(counts_by_stage.values())

    def scanned_rows(self):
        return sum(
            _get_task_metric(task, "Input Metrics", "Records Read")
            for task in self.of_kind("TaskEnd")
        )

    def shuffled_rows(self):
        return sum(map(sum, self.shuffled_rows_by_stage()))

    def scanned_rows_by_micro_batch(self):
        batch_id_by_stage, counts_by_batch = {}, Counter()
        for job in self.of_kind("JobStart"):
            batch_id_by_stage |= dict.fromkeys(
                job["Stage IDs"],
                int(job["Properties"].get("streaming.sql.batchId", -1)),
            )
        for task in self.of_kind("TaskEnd"):
            counts_by_batch[batch_id_by_stage[task["Stage ID"]]] += _get_task_metric(
                task, "Input Metrics", "Records Read"
            )
        return [
            counts_by_batch[batch_id] for batch_id in range(max(counts_by_batch) + 1)
        ]


def _get_task_metric(task, group, name):
    return task.get("Task Metrics", {}).get(group, {}).get(name, 0)


@contextmanager
def recording(spark, folder):
    """Yield a ``SparkEventLog`` that is populated when the ``with`` block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    events = SparkEventLog()
    folder.mkdir()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "log").open(encoding="utf-8") as log_file:
        events.extend(map(json.loads, log_file))
