"""Command-line interface: ``python -m prodrome <command> --help``.

Each command is a function whose first parameter is the SparkSession; its other parameters become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from prodrome.catalog import QUERIES
from prodrome.errors import InputError
from prodrome.graph.bipartite import write_graph
from prodrome.models import comparison, risk
from prodrome.models.multiclass import train_disease_classifier
from prodrome.operators.enrichment import POPULATION_KEY, select_static_features
from prodrome.operators.timelines import Timelines
from prodrome.plans import (
    audits,
    case_control,
    deliveries,
    enrichment,
    incremental,
    loading,
    matching,
    multiclass,
    study,
)
from prodrome.session import build_session, setting
from prodrome.sources.tables import (
    POPULATION_KEY_CONF,
    STUDY_SPEC_CONF,
    is_parquet,
    read_inputs,
    read_table,
)
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import require_disjoint_paths, short_lived_scratch, write_table
from prodrome.streaming import jobs
from prodrome.streaming.inbox import read_inbox
from prodrome.streaming.store import StreamStore

_MODELS = {
    "multiclass": train_disease_classifier,
    "logistic": risk.train_case_control_models,
    **comparison.TRAINERS,
    "screening": risk.screen_undiagnosed,
}

_FIXED_SNAPSHOT_STREAMS = {
    "multiclass": jobs.append_multiclass_rows,
    "case-control": jobs.append_case_control_rows,
    "delivery-report": jobs.track_deliveries,
}


def _read_spec(path: str) -> StudySpec:
    return StudySpec.from_json(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "outcomes": {"help": "the outcomes: a Parquet or CSV file or folder"},
    "visits": {"help": "the visits: a Parquet or CSV file or folder"},
    "new_outcomes": {"help": "a later delivery of outcomes"},
    "new_visits": {"help": "a later delivery of visits, without static features"},
    "population": {"help": "the static features, one row per patient"},
    "population_key": {"help": "the population's id column (default: %(default)s)"},
    "features": {
        "help": "the population columns to merge (default: all)",
        "nargs": "+",
    },
    "output": {"help": "the folder to write; earlier output in it is replaced"},
    "folder": {"help": "the output folder of an earlier dataset job"},
    "code_lists": {
        "help": "candidate lists of revealing codes: a table of list_name, disease and icd_code"
    },
    "null_tokens": {
        "help": "the cells, besides empty ones, that are null (default: NA)",
        "nargs": "*",
    },
    "match_on": {
        "help": "the population columns that a control must share (default: sex and age)",
        "nargs": "+",
    },
    "n_controls": {
        "help": "the most controls per case (default: %(default)s)",
        "type": int,
    },
    "delivery_id": {
        "help": "a name by which the delivery is recognised if sent again (default: a digest of it)"
    },
    "families": {
        "help": "a folder with the outputs of 'train' as graphsage, han and sequence"
    },
    "store": {"help": "the folder that keeps the result between runs"},
    "spec": {
        "help": "a JSON file with the study's diseases (default: seven fibrotic ones)",
        "type": _read_spec,
    },
    "rank": {
        "help": "on a date tie, the delivery of lower rank wins (default: the order of arrival)",
        "type": int,
    },
    "models": {"help": "the output folder of 'train --model screening'"},
    "model": {"help": "the kind of model", "choices": list(_MODELS)},
    "result": {
        "help": "what to keep current",
        "choices": list(_FIXED_SNAPSHOT_STREAMS),
    },
    "visit_inbox": {"help": "the folder in which files of visits arrive"},
    "visit_schema": {
        "help": "a Parquet or CSV table with the format and columns of the arriving visits"
    },
    "outcome_inbox": {"help": "the folder in which files of outcomes arrive"},
    "outcome_schema": {
        "help": "a Parquet or CSV table with the format and columns of the arriving outcomes"
    },
    "interval": {
        "help": "keep running and look for files this often, as in '10 minutes' (default: once)"
    },
    "name": {
        "help": "the query; the command 'list' shows them all",
        "choices": list(QUERIES),
        "metavar": "NAME",
    },
    "data_dir": {
        "help": "a folder with one <name>.parquet or <name>.csv per study table"
    },
}


def train(
    spark: SparkSession,
    model: str,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Train and save a model of the given type, write its scores and report evaluation metrics."""
    _MODELS[model](_load_timelines(spark, outcomes, visits, output, spec), output)


def screen(
    spark: SparkSession,
    models: str,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Score undiagnosed patients with previously trained screening models."""
    risk_models = risk.RiskModels.load(spark, models)
    write_table(
        risk.score_undiagnosed(
            _load_timelines(spark, outcomes, visits, output, spec), risk_models
        ),
        output,
    )


def compare_models(
    spark: SparkSession,
    families: str,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Compare the disease predictions of trained graph and sequence models on held-out patients."""
    comparison.compare_families(
        _load_timelines(spark, outcomes, visits, output, spec), families, output
    )


def graph(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Write the graph of eligible patients and their history codes."""
    write_graph(_load_timelines(spark, outcomes, visits, output, spec), output)


def stream_first_visits(
    spark: SparkSession,
    visit_inbox: str,
    visit_schema: str,
    store: str,
    interval: str | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Incrementally update each patient's first visit as files arrive."""
    jobs.track_first_visits(
        _read_input_stream(spark, visit_inbox, visit_schema),
        StreamStore(spark, store, interval),
        spec,
    )


def stream_assignments(
    spark: SparkSession,
    outcome_inbox: str,
    outcome_schema: str,
    store: str,
    interval: str | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Incrementally update the disease assignments as files arrive."""
    jobs.track_assignments(
        _read_input_stream(spark, outcome_inbox, outcome_schema),
        StreamStore(spark, store, interval),
        spec,
    )


def stream_cohort(
    spark: SparkSession,
    outcome_inbox: str,
    outcome_schema: str,
    visit_inbox: str,
    visit_schema: str,
    store: str,
    interval: str | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Incrementally update the eligible cohort as outcome and visit files arrive."""
    streams = _read_input_stream(
        spark, outcome_inbox, outcome_schema
    ), _read_input_stream(spark, visit_inbox, visit_schema)
    jobs.track_cohort(*streams, StreamStore(spark, store, interval), spec)


def stream_frozen(
    spark: SparkSession,
    result: str,
    visit_inbox: str,
    visit_schema: str,
    outcomes: str,
    visits: str,
    store: str,
    interval: str | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Label or count incoming visits against a fixed cohort snapshot taken on the first run."""
    snapshot_inputs = read_inputs(spark, outcomes, visits, spec)
    visit_stream = _read_input_stream(spark, visit_inbox, visit_schema)
    _FIXED_SNAPSHOT_STREAMS[result](
        visit_stream, *snapshot_inputs, StreamStore(spark, store, interval), spec
    )


def stream_enrich(
    spark: SparkSession,
    visit_inbox: str,
    visit_schema: str,
    population: str,
    store: str,
    population_key: str = POPULATION_KEY,
    features: Sequence[str] | None = None,
    interval: str | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
) -> None:
    """Join static features onto incoming visits and append the result to a store."""
    static_df = select_static_features(
        read_table(spark, population), population_key, features
    )
    visit_stream = _read_input_stream(spark, visit_inbox, visit_schema)
    jobs.append_enriched_visits(
        visit_stream, static_df, StreamStore(spark, store, interval), spec
    )


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    spec: StudySpec = FIBROSIS_STUDY,
    population_key: str = POPULATION_KEY,
) -> None:
    """Run one query on a folder of study tables, and show its first rows or write the result as Parquet."""
    with setting(spark, STUDY_SPEC_CONF, spec.to_json()), setting(
        spark, POPULATION_KEY_CONF, population_key
    ):
        if output is None:
            QUERIES[name](spark, data_dir).show(50, truncate=60)
        else:
            require_disjoint_paths(spark, output, data_dir)
            write_table(QUERIES[name](spark, data_dir), output)


_COMMANDS: dict[str, Callable[..., object]] = {
    "multiclass": multiclass.build_multiclass,
    "case-control": case_control.build_case_control,
    "audit-case-control": case_control.audit_case_control,
    "label-tables": case_control.build_label_tables,
    "matched-sets": matching.build_matched_sets,
    "dropped-rows": audits.account_for_rows,
    "audit-code-lists": audits.audit_code_lists,
    "enrich": enrichment.enrich_visits,
    "study": study.rebuild_study,
    "load-outcomes": loading.load_outcome_files,
    "load-visits": loading.load_visit_files,
    "load-population": loading.load_population,
    "multiclass-from-deliveries": deliveries.build_multiclass_from_files,
    "case-control-from-deliveries": deliveries.build_case_control_from_files,
    "upsert-cohort": incremental.upsert_cohort,
    "refresh-multiclass": incremental.refresh_multiclass,
    "refresh-static": enrichment.refresh_static_features,
    "stream-first-visits": stream_first_visits,
    "stream-assignments": stream_assignments,
    "stream-cohort": stream_cohort,
    "stream-frozen": stream_frozen,
    "stream-enrich": stream_enrich,
    "graph": graph,
    "train": train,
    "screen": screen,
    "compare-models": compare_models,
    "query": query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="prodrome", description="Cohorts and training sets from patient records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS[parameter.name],
            )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a traceback."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(function)}"
                for name, function in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("prodrome").setLevel(logging.INFO)
    spark = build_session(f"prodrome {command}")
    try:
        with short_lived_scratch(spark):
            _COMMANDS[command](spark, **options)
    except InputError as error:
        raise SystemExit(f"prodrome {command}: {error}") from error
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search("Malformed CSV record: (.{0,200})", str(error)):
            raise SystemExit(
                f"prodrome {command}: a record has too few or too many cells: {match[1]}"
            ) from error
        raise


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("`", "")


def _load_timelines(
    spark: SparkSession, outcomes: str, visits: str, output: str, spec: StudySpec
) -> Timelines:
    require_disjoint_paths(spark, output, outcomes, visits)
    return Timelines(*read_inputs(spark, outcomes, visits, spec), spec)


def _read_input_stream(
    spark: SparkSession, input_dir: str, sample_path: str
) -> DataFrame:
    file_format = "parquet" if is_parquet(spark, sample_path) else "csv"
    return read_inbox(
        spark, input_dir, read_table(spark, sample_path).schema, file_format=file_format
    )
