"""Command-line interface: ``python -m cohortloom`` or ``spark-submit cohortloom/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from cohortloom.jobs import JOBS, JOBS_BY_TOPIC, STREAMS
from cohortloom.linkage.orphans import write_relinked_delivery
from cohortloom.session import create_session
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.extracts import ingest_extract
from cohortloom.sources.locations import Location
from cohortloom.sources.schemas import SCHEMAS
from cohortloom.sources.store import TableStore


def _list(_: argparse.Namespace) -> None:
    topics = {
        topic: {job.__name__: job for job in jobs}
        for topic, jobs in JOBS_BY_TOPIC.items()
    }
    for topic, jobs in {**topics, "Streams": STREAMS}.items():
        print(topic)
        for name, job in jobs.items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    available_args = {
        "store_dir": options.store,
        "settings": options.settings,
        "n_buckets": options.buckets,
        "key_dir": options.key_store,
    }
    job_kwargs = {
        name: available_args[name]
        for name in inspect.signature(job).parameters
        if name in available_args
    }
    result = job(create_session(), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _tables(options: argparse.Namespace) -> None:
    store = TableStore(Location(create_session(), options.store))
    for table in store.tables():
        print(table, store.current(table).folder.path, sep="\t")


def _land(options: argparse.Namespace) -> None:
    pull_date = options.settings.pull_date
    ingest_extract(
        create_session(), options.extract, options.table, options.data_dir, pull_date
    )


def _relink(options: argparse.Namespace) -> None:
    write_relinked_delivery(
        Delivery(create_session(), options.data_dir), options.folder
    )


def _stream(options: argparse.Namespace) -> None:
    inbox = Delivery(create_session(), options.inbox)
    job = STREAMS[options.stream](
        inbox,
        options.folder,
        options.settings,
        options.files_per_batch,
        options.state_partitions,
    )
    job.run(options.every)
    job.result().show(truncate=40)


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortloom", description="Prepare a hospital cohort."
    )
    commands = parser.add_subparsers(title="commands", required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", type=_settings_file, default=DEFAULT_SETTINGS, help="a JSON file"
    )

    commands.add_parser("list", help="say what each job does").set_defaults(
        command=_list
    )

    run = commands.add_parser("run", parents=[common], help="run a job on a delivery")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="the folder of the delivery's tables")
    run.add_argument("--store", help="the folder for the tables that the job stores")
    run.add_argument(
        "--output", help="a new folder for the result, which is otherwise previewed"
    )
    run.add_argument(
        "--buckets", type=int, help="bucket a build's subject tables into so many"
    )
    run.add_argument(
        "--key-store", help="the folder for the table that undoes a release's ids"
    )
    run.set_defaults(command=_run)

    tables = commands.add_parser(
        "tables", help="say where each stored table's current files are"
    )
    tables.add_argument("store")
    tables.set_defaults(command=_tables)

    land = commands.add_parser(
        "land", parents=[common], help="add a CSV extract to a delivery"
    )
    land.add_argument("table", choices=SCHEMAS)
    land.add_argument("extract", help="a CSV file or a folder of them")
    land.add_argument("data_dir", help="the folder of the delivery's tables")
    land.set_defaults(command=_land)

    relink = commands.add_parser(
        "relink", help="copy a delivery with its mistyped ids put right"
    )
    relink.add_argument("data_dir", help="the folder of the delivery's tables")
    relink.add_argument("folder", help="a new folder for the mended delivery")
    relink.set_defaults(command=_relink)

    stream = commands.add_parser(
        "stream", parents=[common], help="process files as they arrive"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("inbox", help="a delivery whose table folders gain files")
    stream.add_argument(
        "folder", help="the shared folder for the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every", help='keep running, looking this often, such as "5 minutes"'
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )
    stream.set_defaults(command=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
