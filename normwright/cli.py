"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from normwright import streaming
from normwright.commands import JobCli, run_command, summary
from normwright.errors import InputError
from normwright.jobs import cycle, reconcile, schedules, sites, transfer, upkeep
from normwright.queries.catalog import all_queries
from normwright.sources.tables import replace_table, require_disjoint_paths
from normwright.streaming.job import StreamJob


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query on a data directory and write the result as a table; `list` shows the available queries."""
    queries = all_queries()
    if name not in queries:
        raise InputError(f"there is no query called {name}")
    require_disjoint_paths(spark, [output], [data_dir])
    replace_table(queries[name](spark, data_dir), output)


JOBS: dict[str, Callable] = {
    "equipment-report": schedules.equipment_report,
    "recalculate-equipment": schedules.recalculate_equipment,
    "generate-equipment": schedules.generate_equipment,
    "generate-resources": schedules.generate_resources,
    "snapshot-diff": schedules.snapshot_diff,
    "clean-assignments": schedules.clean_assignments,
    "workbook-equipment-report": sites.workbook_equipment_report,
    "workbook-recalculate-equipment": sites.workbook_recalculate_equipment,
    "workbook-generate-equipment": sites.workbook_generate_equipment,
    "workbook-generate-resources": sites.workbook_generate_resources,
    "workbook-shared-boq": sites.workbook_shared_boq,
    "workbook-snapshot-diff": sites.workbook_snapshot_diff,
    "check-workbook-columns": transfer.check_workbook_columns,
    "read-assignment-workbooks": transfer.read_assignment_workbooks,
    "read-boq-workbooks": transfer.read_boq_workbooks,
    "export-project-workbooks": transfer.export_project_workbooks,
    "generate-project-workbooks": transfer.generate_project_workbooks,
    "generate-project-equipment": transfer.generate_project_equipment,
    "merge-assignment-changes": upkeep.merge_assignment_changes,
    "upsert-norm-revisions": upkeep.upsert_norm_revisions,
    "generate-missing-resources": upkeep.generate_missing_resources,
    "stack-snapshot": upkeep.stack_snapshot,
    "post-site-progress": reconcile.post_site_progress,
    "snapshot-change-feed": reconcile.snapshot_change_feed,
    "merge-concurrent-edits": reconcile.merge_concurrent_edits,
    "update-cycle": cycle.update_cycle,
    "query": run_query,
}
STREAMS: dict[str, type[StreamJob]] = {
    "stream-workbook-intake": streaming.WorkbookIntake,
    "stream-assignment-state": streaming.AssignmentState,
    "stream-derived-units": streaming.DerivedUnits,
    "stream-daily-earned-units": streaming.DailyEarnedUnits,
    "stream-progress-at-norm-in-force": streaming.ProgressAtNormInForce,
    "stream-material-overruns": streaming.MaterialOverruns,
}


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:34} {summary(query)}")


def main(argv: list[str] | None = None) -> int:
    """Run a single command. Returns exit code 2 if the inputs are invalid."""
    command, options = _commands().parse(argv)
    if command == "list":
        list_queries()
        return 0
    return run_command(command, partial(_run_job, command=command, options=options))


def _run_job(spark: SparkSession, command: str, options: dict) -> None:
    if command in JOBS:
        JOBS[command](spark, **options)
    else:
        trigger_interval = options.pop("every")
        STREAMS[command](spark, **options).start(trigger_interval).awaitTermination()


def _commands() -> JobCli:
    cli = JobCli("normwright", "Plan labor and equipment from material and norms.")
    cli.add("list", list_queries)
    for name, job in JOBS.items():
        cli.add(name, job)
    for name, stream in STREAMS.items():
        cli.add(name, stream).add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    return cli
