"""Helpers for inspecting Spark execution plans and input metrics."""

from contextlib import contextmanager


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each action run in the block."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    plans = []
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= baseline_id:
            break
        plans.append(execution.physicalPlanDescription())


def count_rows_read(spark, action):
    """Run ``action`` and return the total number of rows scanned by its jobs, including streaming jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        ),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
