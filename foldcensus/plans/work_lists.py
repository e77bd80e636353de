"""Jobs that plan a run or its recovery. Their lists can be passed to the main jobs as ``work_list``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldcensus.operators import attempts, hit_files, reconciliation, structures
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.tables import save_table


def write_manifest(structure_files: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``manifest`` table, which lists the structure files that a run would search."""
    return save_table(structures.manifest(structure_files), output_dir, "manifest")


def plan_restart(
    structure_files: DataFrame,
    search_output: DataFrame,
    report_files: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the ``restart_plan`` table and the derived work lists ``to_search`` and ``to_parse``."""
    actions = reconciliation.plan_restart_actions(
        structure_files, search_output, report_files
    )
    plan = save_table(actions, output_dir, "restart_plan")
    for action in ("search", "parse"):
        work_list = plan.filter(col("action") == action).select(*STRUCTURE_KEY)
        save_table(work_list, output_dir, f"to_{action}")
    return plan


def queue_retries(
    structure_files: DataFrame, search_attempts: DataFrame, output_dir: str
) -> DataFrame:
    """Write the structures that still need a search to the ``retry_queue`` work list."""
    queue = attempts.retry_queue(
        structures.get_structure_ids(structure_files), search_attempts
    )
    return save_table(queue, output_dir, "retry_queue")


def quarantine_bad_lines(search_output: DataFrame, output_dir: str) -> DataFrame:
    """Write the malformed lines that cause hit files to be rejected to the ``quarantine`` table."""
    return save_table(
        hit_files.find_malformed_lines(search_output), output_dir, "quarantine"
    )
