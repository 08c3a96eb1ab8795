"""Ingest JSON reviews from files or a stream into a table or into window folders."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from reviewdock.jobs.launch import DESTINATION_KINDS, SOURCE_KINDS, Launch, launch
from reviewdock.operators.windows import Windows
from reviewdock.settings import apply_default_settings


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_seconds_or_unlimited(text: str) -> timedelta | None:
    return None if text == "unlimited" else _parse_seconds(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewdock", description=__doc__)
    add_arg = parser.add_argument
    add_arg("--source", required=True, choices=SOURCE_KINDS)
    add_arg(
        "--input",
        required=True,
        help="a path or glob, a topic folder, or kafka://host/topic",
    )
    add_arg("--destination", required=True, choices=DESTINATION_KINDS)
    add_arg("--output", required=True, help="a table name or a folder")
    add_arg(
        "--function", help="'sentiment', or the dotted name of your own row function"
    )
    add_arg(
        "--require-function",
        action="store_true",
        help="fail if it cannot be loaded or set up",
    )
    add_arg(
        "--rejects", help="a table for invalid input, which otherwise fails the job"
    )
    add_arg("--errors", help="a table for rows on which a Python function fails")
    add_arg("--expired", help="a table for rows that come too late for their window")
    add_arg("--checkpoint", help="where a stream keeps its progress")
    add_arg(
        "--every",
        type=_parse_seconds,
        default="10",
        help="seconds between micro-batches",
    )
    add_arg(
        "--until-caught-up", action="store_true", help="end a stream after its backlog"
    )
    add_arg("--window", type=_parse_seconds, default="60", help="seconds in a window")
    add_arg(
        "--lateness",
        type=_parse_seconds_or_unlimited,
        default="60",
        help="seconds that a window takes late rows, or 'unlimited'",
    )
    add_arg(
        "--watermark",
        choices=("source", "derived"),
        default="source",
        help="judge lateness by the source's watermark, or by the newest event so far",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reviewdock").setLevel(logging.INFO)
    query = launch(
        apply_default_settings(
            SparkSession.builder.appName("reviewdock").getOrCreate()
        ),
        Launch(args.source, args.input, args.destination, args.output, args.function),
        rejects=args.rejects,
        errors=args.errors,
        expired=args.expired,
        checkpoint=args.checkpoint,
        every=None if args.until_caught_up else args.every,
        windows=Windows(args.window, args.lateness),
        derive_watermark=args.watermark == "derived",
        function_options={"strict": args.require_function},
    )
    if query is not None:
        query.awaitTermination()


if __name__ == "__main__":
    main()
