"""Run a corpus operator on Parquet input and write to a new directory. See ``python -m postlake.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postlake.llm import bpe
from postlake.llm.decontamination import drop_contaminated, mask_contamination
from postlake.llm.exact_dedup import drop_exact_copies
from postlake.llm.html_text import extract_main_text
from postlake.llm.jaccard_join import drop_near_copies
from postlake.llm.line_dedup import drop_repeated_lines
from postlake.llm.packing import pack_sequences
from postlake.llm.quality import drop_low_quality
from postlake.llm.secret_scan import redact_secrets
from postlake.llm.spelling import spelling_variants
from postlake.llm.token_shards import TokenShards
from postlake.llm.url_filter import judge_urls
from postlake.llm.whitening import whiten
from postlake.session import apply_defaults, build_session
from postlake.storage.workspace import scratch_scope
from postlake.tables import empty_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Omitted options fall back to the operator's defaults."""
    options = vars(_build_parser().parse_args(argv))
    operator, input_path, output_path = map(
        options.pop, ("operator", "input", "output")
    )
    spark = apply_defaults(SparkSession.getActiveSession() or build_session())
    input_df = spark.read.parquet(input_path)
    if operator is judge_urls:
        empty_outcomes_df = empty_table(spark, {"url": "string", "bad": "boolean"})
        options["outcomes"] = (
            spark.read.parquet(options["outcomes"])
            if "outcomes" in options
            else empty_outcomes_df
        )
    if "benchmark" in options:
        options["benchmark"] = spark.read.parquet(options["benchmark"])
    with scratch_scope():
        if operator is TokenShards:
            TokenShards(spark, output_path).write(input_df, **options)
        else:
            operator(input_df, **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, operator, help_text, **option_types):
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        for option, option_type in option_types.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=option_type,
                required=option == "end_id",
            )
        return subparser

    url_parser = add_command(
        "judge-urls",
        judge_urls,
        "Allow or block each page.",
        max_bad_rate=float,
        confidence=float,
    )
    url_parser.add_argument(
        "--outcomes",
        help="Parquet with the url of each labelled page and whether it is bad",
    )
    url_parser.add_argument(
        "--rule",
        dest="rules",
        nargs=2,
        action="append",
        metavar=("VERDICT", "HOST/PATH"),
    )
    url_parser.add_argument(
        "--suffixes", nargs="+", help="public suffixes, whose tenants are judged apart"
    )
    add_command(
        "extract-html",
        extract_main_text,
        "Add the main text of each page.",
        window=int,
        surge_chars=int,
    )
    add_command(
        "filter-quality",
        drop_low_quality,
        "Keep the documents that are probably good.",
        min_quality=float,
    )
    add_command(
        "dedup-exact", drop_exact_copies, "Keep one of each text.", max_filter_bytes=int
    )
    near_dedup_parser = add_command(
        "dedup-near",
        drop_near_copies,
        "Keep one of each group of near copies.",
        width=int,
        threshold=float,
    )
    near_dedup_parser.add_argument("--max-filter-bytes", type=int)
    add_command(
        "dedup-lines",
        drop_repeated_lines,
        "Keep a line in one document only.",
        min_chars=int,
        max_filter_bytes=int,
    )
    decontaminate_parser = add_command(
        "decontaminate",
        drop_contaminated,
        "Drop texts with benchmark passages.",
        window=int,
        max_share=float,
    )
    mask_parser = add_command(
        "mask-benchmark",
        mask_contamination,
        "Mask benchmark passages.",
        window=int,
        mask=str,
    )
    for subparser in (decontaminate_parser, mask_parser):
        subparser.add_argument(
            "--benchmark",
            required=True,
            help="Parquet with the item_id and text of each test item",
        )
    add_command(
        "spelling",
        spelling_variants,
        "List each word's usual form.",
        min_length=int,
        min_count=int,
        ratio=float,
    )
    whiten_parser = add_command(
        "whiten",
        whiten,
        "Add each embedding's whitened components.",
        column=str,
        components=int,
        scale=int,
    )
    whiten_parser.add_argument(
        "--model",
        help="a new folder to store the fit in, or one whose fit is to be applied",
    )
    add_command(
        "mask-secrets", redact_secrets, "Mask credentials.", mask=str, min_score=float
    )
    add_command(
        "encode", bpe.encode, "Add the token ids of each text.", tokenizer_path=str
    )
    add_command(
        "decode",
        bpe.decode,
        "Add the text of each row's token ids.",
        tokenizer_path=str,
    )
    add_command(
        "pack",
        pack_sequences,
        "Pack documents into training sequences.",
        end_id=int,
        length=int,
        tokenizer_path=str,
    )
    add_command(
        "shard",
        TokenShards,
        "Write searchable token shards.",
        end_id=int,
        shard_tokens=int,
        tokenizer_path=str,
    )
    return parser
