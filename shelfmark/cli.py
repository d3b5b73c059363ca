"""Run the library's jobs from a shell or a scheduler.

A TABLE is the name of a catalog table or, if it contains a slash, a Parquet file or folder. Hosted
models are used when configured in the session's spark.shelfmark.* settings.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import transform

from shelfmark import queries
from shelfmark.functions.prompts import citation
from shelfmark.models.hosted import HostedChat, HostedEmbedder, HostedLayoutParser
from shelfmark.operators.agent import MAX_STEPS
from shelfmark.operators.index import DEFAULT_PROBES, VectorIndex
from shelfmark.operators.retrieval import ANSWER_K
from shelfmark.plans import build, refresh
from shelfmark.plans.answer import answer_from_index
from shelfmark.plans.evaluate import evaluate
from shelfmark.plans.interactive import LoadedIndex
from shelfmark.plans.serve import open_agent, serve_requests
from shelfmark.session import get_session, create_scratch_database
from shelfmark.streaming.indexing import sync_chunks
from shelfmark.streaming.serving import serve_agent

# Index builder for each document table type that doesn't need a cleaning model.
TEXT_INDEX_BUILDERS = {
    "web-pages": build.build_from_web_pages,
    "markdown": build.build_from_markdown,
}

Command = Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or save its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = get_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    result = options.run(spark, options)
    if not isinstance(result, DataFrame):
        print(result or "Done.")
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False, vertical=True)


def _run_build(spark: SparkSession, options: Namespace) -> build.IndexReport:
    """Build an index from a folder of files or from a table."""
    database = _resolve_database(spark, options)
    if options.kind == "vectors":
        chunks = _read_table(spark, options.source)
        quarantine_table = f"{database}.vectors_quarantined"
        return build.build_from_vectors(
            spark,
            chunks,
            options.index,
            quarantine_table,
            options.vectors_per_list,
            embedder=options.embedder,
        )
    build_args = (
        build.BuildTables.in_database(database, options.table_format),
        options.index,
        _build_index_config(spark, options),
    )
    # The cleaning model rewrites entire documents, so don't limit its output tokens.
    cleaner = HostedChat.configured(spark, "chat", max_tokens=None)
    if options.kind == "files":
        layout_parser = HostedLayoutParser.configured(spark, "layout")
        return build.build_from_files(
            spark, options.source, *build_args, layout_parser, cleaner, options.images
        )
    if options.kind == "parsed":
        return build.build_from_parsed(
            spark, _read_table(spark, options.source), *build_args, cleaner
        )
    return TEXT_INDEX_BUILDERS[options.kind](
        spark, _read_table(spark, options.source), *build_args
    )


def _run_switch_embedder(spark: SparkSession, options: Namespace) -> build.IndexReport:
    """Re-embed an index's texts with the configured embedder, falling back to the built-in one."""
    embedder = HostedEmbedder.configured(spark, "embedding")
    quarantine_table = "chunks_quarantined"
    return build.switch_embedder(
        spark,
        options.index,
        embedder,
        f"{_resolve_database(spark, options)}.{quarantine_table}",
    )


def _run_ask(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer questions from an index and cite the sources."""
    answers = answer_from_index(
        spark,
        options.index,
        _read_table(spark, options.table) if options.table else options.question,
        f"{_resolve_database(spark, options)}.answers",
        k=options.k,
        n_probes=options.probes,
        embedder=HostedEmbedder.configured(spark, "embedding"),
        chat=HostedChat.configured(spark, "chat"),
    )
    citations = transform(
        "sources", lambda source, i: citation(i + 1, source["path"], source["score"])
    )
    return answers.select(
        "question_id", "question", "answer", citations.alias("citations")
    )


def _chat(spark: SparkSession, options: Namespace) -> None:
    """Load an index once and answer questions from standard input, one per line."""
    models = HostedEmbedder.configured(spark, "embedding"), HostedChat.configured(
        spark, "chat"
    )
    index = LoadedIndex(spark, options.index, *models, options.probes)
    for question in filter(None, map(str.strip, sys.stdin)):
        reply = index.ask(question, k=options.k)
        print(reply.answer)
        for rank, source in enumerate(reply.sources, 1):
            pages = "".join(f", p. {page}" for page in source.get("pages") or ())
            print(f"  {rank}. {source['path']}{pages} (Score: {source['score']:.4f})")
        print(f"  Found in {reply.seconds:.2f} s.", flush=True)


def _run_serve(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the agent over a table of requests."""
    requests = _read_table(spark, options.requests)
    response_table = f"{_resolve_database(spark, options)}.responses"
    agent_options = _build_agent_options(spark, options)
    return serve_requests(
        spark,
        options.index,
        requests,
        response_table,
        trace_table=options.traces,
        **agent_options,
    )


def _run_serve_stream(spark: SparkSession, options: Namespace) -> None:
    """Run the agent on requests streamed from a folder."""
    agent = open_agent(spark, options.index, **_build_agent_options(spark, options))
    serve_agent(
        spark, options.feed, agent, options.events, options.checkpoint, options.every
    ).awaitTermination()


def _run_evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the agent on a table of evaluation cases and show the mean of each metric."""
    agent = open_agent(spark, options.index, **_build_agent_options(spark, options))
    database = _resolve_database(spark, options)
    evaluate(
        spark,
        _read_table(spark, options.cases),
        agent,
        f"{database}.case_scores",
        f"{database}.mean_scores",
    )
    return spark.table(f"{database}.mean_scores")


def _run_sync(spark: SparkSession, options: Namespace) -> None:
    """Sync a chunk store and its index with document changes streamed from a folder."""
    config = _build_index_config(spark, options)
    store = refresh.ChunkStore(spark, options.store, config)
    if not store.exists():
        store.rebuild(_read_table(spark, options.documents))
    if not VectorIndex.exists(spark, options.index):
        store.learn_index(options.index)
    stream = sync_chunks(
        spark,
        options.feed,
        options.store,
        options.checkpoint,
        config,
        options.index,
        options.every,
    )
    stream.awaitTermination()


def _run_prune(spark: SparkSession, options: Namespace) -> None:
    """Remove deleted documents from an index and flag the changed ones."""
    refresh.prune(spark, options.index, _read_table(spark, options.changes))


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact an index by rewriting it without deleted and superseded entries."""
    VectorIndex.load(spark, options.index).save(options.index)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query over a folder of Parquet tables."""
    return queries.discover_queries()[options.name](spark, options.data)


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--database", help="where tables are written; by default a new scratch database"
    )
    common_parser.add_argument(
        "--output", metavar="FOLDER", help="save the resulting rows to this new folder"
    )

    index_parser = ArgumentParser(add_help=False)
    index_parser.add_argument("--index", required=True, metavar="FOLDER")
    training_parser = ArgumentParser(add_help=False, parents=[index_parser])
    training_parser.add_argument(
        "--vectors-per-list", type=int, default=build.BuildConfig.vectors_per_list
    )
    search_parser = ArgumentParser(add_help=False, parents=[index_parser])
    search_parser.add_argument(
        "--probes",
        type=int,
        default=DEFAULT_PROBES,
        help="lists to search; more miss less",
    )
    agent_parser = ArgumentParser(add_help=False, parents=[search_parser])
    agent_parser.add_argument("--max-steps", type=int, default=MAX_STEPS)
    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument("feed", help="the folder in which Parquet files arrive")
    stream_parser.add_argument("--checkpoint", required=True, metavar="FOLDER")
    stream_parser.add_argument(
        "--every",
        help='an interval such as "1 minute"; by default stop when the feed is drained',
    )

    parser = ArgumentParser(prog="shelfmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, common_parser],
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("build", _run_build, training_parser)
    command.add_argument(
        "kind", choices=["files", "parsed", *TEXT_INDEX_BUILDERS, "vectors"]
    )
    command.add_argument("source", help="the landing folder, or a TABLE of that kind")
    command.add_argument(
        "--embedder", metavar="NAME", help="for vectors: the model that made them"
    )
    command.add_argument(
        "--images",
        metavar="FOLDER",
        help="for files: where a layout model's page images go",
    )
    command.add_argument(
        "--table-format",
        metavar="FORMAT",
        help="of new tables, such as parquet, orc or delta",
    )

    command = add_command("ask", _run_ask, search_parser)
    question_group = command.add_mutually_exclusive_group(required=True)
    question_group.add_argument("question", nargs="*", default=[])
    question_group.add_argument(
        "--table", metavar="TABLE", help="a table of question_id and question"
    )
    command.add_argument("-k", type=int, default=ANSWER_K, help="sources per answer")

    command = add_command("chat", _chat, search_parser)
    command.add_argument("-k", type=int, default=ANSWER_K, help="sources per answer")

    command = add_command("serve", _run_serve, agent_parser)
    command.add_argument("requests", metavar="TABLE")
    command.add_argument(
        "--traces", metavar="NAME", help="a catalog table to write the timed spans to"
    )

    command = add_command("sync", _run_sync, stream_parser, training_parser)
    command.add_argument("--store", required=True, metavar="FOLDER")
    command.add_argument(
        "--documents",
        required=True,
        metavar="TABLE",
        help="what a new store starts from",
    )

    command = add_command("query", _run_query)
    command.add_argument(
        "name", choices=sorted(queries.discover_queries()), metavar="NAME"
    )
    command.add_argument("data", help="the folder of tables")

    add_command(
        "serve-stream", _run_serve_stream, stream_parser, agent_parser
    ).add_argument("--events", required=True, metavar="FOLDER")
    add_command("evaluate", _run_evaluate, agent_parser).add_argument(
        "cases", metavar="TABLE"
    )
    add_command("prune", _run_prune, index_parser).add_argument(
        "changes", metavar="TABLE"
    )
    add_command("switch-embedder", _run_switch_embedder, index_parser)
    add_command("save-anew", _run_compact, index_parser)
    return parser


def _read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(name) if "/" in name else spark.table(name)


def _resolve_database(spark: SparkSession, options: Namespace) -> str:
    return options.database or create_scratch_database(spark)


def _build_index_config(spark: SparkSession, options: Namespace) -> build.BuildConfig:
    embedder = HostedEmbedder.configured(spark, "embedding")
    return build.BuildConfig(
        embedder=embedder, vectors_per_list=options.vectors_per_list
    )


def _build_agent_options(spark: SparkSession, options: Namespace) -> dict:
    return {
        "max_steps": options.max_steps,
        "n_probes": options.probes,
        "model": HostedChat.configured(spark, "chat"),
        "embedder": HostedEmbedder.configured(spark, "embedding"),
    }
