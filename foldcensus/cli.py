"""Run foldcensus jobs from the command line."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import (
    CHECKPOINT_SETTING,
    checkpoint_to_parquet,
    get_checkpoint_dir,
)
from foldcensus.functions.names import HIT_FILE_SUFFIX, REPORT_SUFFIX, STRUCTURE_SUFFIX
from foldcensus.plans import annotate, curation, full_run, search, summarize, work_lists
from foldcensus.plans.search_command import SearchCommand
from foldcensus.plans.stores import hit_store
from foldcensus.queries import get_all_queries
from foldcensus.session import build_session
from foldcensus.sources.folders import list_folders, list_organisms, read_folders
from foldcensus.sources.tables import read_tables

_FOLDERS_HELP = "a root with one subfolder per organism, or several ORGANISM=FOLDER"


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a search command on each structure in a folder, then parse and report its hits."""
    outcomes_df = search.search_folder(
        spark,
        args.organism,
        args.input_dir,
        args.output_dir,
        SearchCommand(args.command, args.time_limit),
        manifest=_table(spark, args.manifest),
        work_list=_table(spark, args.work_list),
        retry_failed=args.retry_failed,
        scratch_dir=args.scratch_dir,
        structures_per_task=args.structures_per_task,
        flush_seconds=args.flush_seconds,
    )
    return outcomes_df.groupBy("status").count()


def _annotate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a report for each structure in a folder from the hit files in the output folder."""
    optional_dfs = _table(spark, args.work_list), _table(spark, args.manifest)
    outcomes_df = annotate.annotate_folder(
        spark, args.organism, args.input_dir, args.output_dir, *optional_dfs
    )
    return outcomes_df.groupBy("status").count()


def _parse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse every hit file into a report, without reading structure files."""
    hit_files_df = read_folders(spark, args.hit_files, HIT_FILE_SUFFIX)
    results_df = annotate.parse(
        hit_files_df, args.output_dir, legacy_ids=args.legacy_ids
    )
    return results_df.groupBy("status").count()


def _annotate_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label domain embeddings by their nearest library domains and write a report per structure."""
    tables = read_tables(spark, args.data_dir, "query_domains", "library_domains")
    search_params = args.k, args.min_score, args.recall
    collated_df = annotate.annotate_by_embedding(
        *tables, args.output_dir, *search_params
    )
    return collated_df.groupBy("organism").sum("count")


def _plan_restart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write work lists of the structures that an interrupted run still has to search or parse."""
    input_dirs = {args.organism: args.input_dir}
    output_dirs = {args.organism: args.output_dir}
    plan_df = work_lists.plan_restart(
        read_folders(spark, input_dirs, STRUCTURE_SUFFIX, with_content=False),
        read_folders(spark, output_dirs, HIT_FILE_SUFFIX),
        read_folders(spark, output_dirs, REPORT_SUFFIX),
        args.output_dir,
    )
    return plan_df.groupBy("action").count()


def _collate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Flatten reports into one long-format CSV per organism."""
    collated_df = summarize.collate_folders(spark, args.reports, args.output_dir)
    return collated_df.groupBy("organism").count()


def _summarize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each organism's family totals and pLDDT statistics from its reports."""
    _, stats_df = summarize.summarize_folders(spark, args.reports, args.output_dir)
    return stats_df


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Annotate, collate and summarize all organisms in one restartable run."""
    return full_run.run_all_stages(
        checkpoint_to_parquet(list_organisms(spark, args.structures)),
        list_folders(spark, args.structures, STRUCTURE_SUFFIX),
        read_folders(spark, args.hit_files, HIT_FILE_SUFFIX),
        args.output_dir,
    )


def _find_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List structure files with identical atoms and write a deduplicated work list."""
    folders = {"structure_files": args.structures, "submitted_files": args.submitted}
    sources = {
        name: read_folders(spark, root, STRUCTURE_SUFFIX)
        for name, root in folders.items()
        if root
    }
    return curation.find_duplicates(sources, args.output_dir).groupBy("source").count()


def _repair_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy legacy reports under their full ids, quarantining duplicate and corrupt reports."""
    actions_df = curation.repair_reports(
        read_folders(spark, args.reports, REPORT_SUFFIX),
        list_folders(spark, args.structures, STRUCTURE_SUFFIX),
        list_folders(spark, args.hit_files, HIT_FILE_SUFFIX),
        hit_store(spark, args.hit_store).current() if args.hit_store else None,
        args.output_dir,
    )
    return actions_df.groupBy("action").count()


def _extract_domains(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split structures into the domains defined by the data folder's stored_hits table."""
    structure_files_df = read_folders(spark, args.structures, STRUCTURE_SUFFIX)
    (hits_df,) = read_tables(spark, args.data_dir, "stored_hits")
    models_df = curation.extract_domains(structure_files_df, hits_df, args.output_dir)
    return models_df.groupBy("organism").count()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables."""
    if args.work_dir:
        spark.conf.set(CHECKPOINT_SETTING, args.work_dir)
    print("Files and tables that the query writes go to", get_checkpoint_dir(spark))
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


class _FoldersAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if all("=" in value for value in values):
            setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))
        elif len(values) == 1:
            setattr(namespace, self.dest, values[0])
        else:
            parser.error(f"{option_string} takes {_FOLDERS_HELP}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldcensus", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job, *positional_args: str, folders: Sequence[str] = ()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in positional_args:
            subparser.add_argument(argument)
        for option in folders:
            subparser.add_argument(
                option,
                nargs="+",
                required=True,
                action=_FoldersAction,
                help=_FOLDERS_HELP,
            )
        return subparser

    search_cmd = add_job("search", _search, "organism", "input_dir", "output_dir")
    search_cmd.add_argument(
        "command", nargs="+", help="after --; with {input} {output} {scratch}"
    )
    search_cmd.add_argument(
        "--time-limit", type=float, default=3600, help="seconds per structure"
    )
    search_cmd.add_argument(
        "--retry-failed", action="store_true", help="repeat failed searches"
    )
    search_cmd.add_argument(
        "--scratch-dir", help="mounted folder for the command's files"
    )
    defaults = search.SearchOptions()
    search_cmd.add_argument(
        "--structures-per-task", type=int, default=defaults.structures_per_task
    )
    search_cmd.add_argument(
        "--flush-seconds", type=float, default=defaults.flush_seconds
    )
    annotate_cmd = add_job("annotate", _annotate, "organism", "input_dir", "output_dir")
    for subparser in (search_cmd, annotate_cmd):
        subparser.add_argument(
            "--work-list", help="Parquet table of organism and structure_id"
        )
        subparser.add_argument(
            "--manifest", help="Parquet table of organism and file_name"
        )
    parse_cmd = add_job("parse", _parse, "output_dir", folders=["--hit-files"])
    parse_cmd.add_argument(
        "--legacy-ids", action="store_true", help="name reports as older runs did"
    )
    vectors_cmd = add_job(
        "annotate-vectors", _annotate_vectors, "data_dir", "output_dir"
    )
    vectors_cmd.add_argument("-k", type=int, default=1, help="hits per domain")
    vectors_cmd.add_argument(
        "--min-score", type=float, help="lowest cosine that counts as a hit"
    )
    vectors_cmd.add_argument(
        "--recall", type=float, help="share of the exact hits that is enough"
    )
    add_job("plan-restart", _plan_restart, "organism", "input_dir", "output_dir")
    add_job("collate", _collate, "output_dir", folders=["--reports"])
    add_job("summarize", _summarize, "output_dir", folders=["--reports"])
    add_job("run", _run, "output_dir", folders=["--structures", "--hit-files"])
    dedup_cmd = add_job(
        "find-duplicates", _find_duplicates, "output_dir", folders=["--structures"]
    )
    dedup_cmd.add_argument(
        "--submitted", nargs="+", action=_FoldersAction, help=_FOLDERS_HELP
    )
    folder_options = ["--reports", "--structures", "--hit-files"]
    repair_cmd = add_job(
        "repair-reports", _repair_reports, "output_dir", folders=folder_options
    )
    repair_cmd.add_argument(
        "--hit-store", help="store of hits whose ids also count as known"
    )
    add_job(
        "extract-domains",
        _extract_domains,
        "data_dir",
        "output_dir",
        folders=["--structures"],
    )
    query_cmd = add_job("query", _query)
    query_cmd.add_argument(
        "--work-dir", help="shared folder for the files and tables it writes"
    )
    query_cmd.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument("--save", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.job(build_session(), args).show()
    except (FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))
