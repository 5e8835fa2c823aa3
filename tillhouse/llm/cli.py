"""Prepare a text corpus step by step. Each command reads a Parquet table and writes to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.llm import (
    bpe,
    decontamination,
    line_chunks,
    near_duplicates,
    privacy,
    quality,
    repeats,
    sharding,
    token_files,
    url_rules,
)
from tillhouse.llm.vocabularies import BYTE_BPE_FILE
from tillhouse.session import create_session_builder
from tillhouse.sources import filesystem

# A command returns the DataFrame to write, or None if it writes its own output layout.
Command = Callable[[DataFrame, Namespace], DataFrame | None]

_TOKENIZER_HELP = "a byte-level BPE file, by its path or its name in TOKENIZER_DIR"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the target path already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = create_session_builder("tillhouse-llm").getOrCreate()
    if filesystem.glob(spark, filesystem.escape(options.target)):
        parser.error(f"{options.target} exists; name a new folder")
    result = options.command(spark.read.parquet(options.source), options)
    if result is not None:
        result.write.parquet(options.target)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "source", help="path or URI of the Parquet table to read"
        )
        subparser.add_argument("target", help="path or URI of the folder to write")
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_option = add_command("filter-urls", _filter_urls)
    add_option(
        "--labelled",
        required=True,
        help="a Parquet table with a url and a boolean unwanted",
    )

    add_option = add_command("filter-quality", _filter_quality)
    add_option(
        "--vocabularies",
        nargs="+",
        default=quality.VOCABULARIES,
        help=".model and .tiktoken files to measure with",
    )
    add_option(
        "--deviations",
        type=float,
        default=quality.MAX_DEVIATIONS,
        help="how far a band reaches from its median",
    )

    add_option = add_command("dedup-lines", _dedup_lines)
    add_option(
        "--every-copy",
        action="store_true",
        help="also remove the first occurrence of a chunk",
    )

    add_option = add_command("dedup-near", _dedup_near)
    add_option(
        "--shingle-words",
        type=int,
        default=near_duplicates.SHINGLE_WORDS,
        help="the words in a shingle",
    )
    add_option(
        "--threshold",
        type=float,
        default=near_duplicates.THRESHOLD,
        help="the least Jaccard similarity of a link",
    )
    add_option(
        "--recall",
        type=float,
        default=near_duplicates.RECALL,
        help="the chance to find a link at the threshold",
    )

    add_option = add_command("dedup-strings", _dedup_strings)
    add_option(
        "--length",
        type=int,
        default=repeats.REPEAT_BYTES,
        help="the bytes of the shortest repeat",
    )

    add_option = add_command("decontaminate", _decontaminate)
    add_option(
        "--benchmark", required=True, help="a Parquet table with item_id and text"
    )
    add_option(
        "--min-tokens",
        type=int,
        default=decontamination.MIN_TOKENS,
        help="how much of an item makes a leak",
    )

    add_option = add_command("replace-pii", _replace_pii)
    add_option(
        "--key-file",
        type=Path,
        required=True,
        help="a local file that holds the secret key",
    )

    add_option = add_command("shard", _shard)
    add_option("--shards", type=int, required=True, help="the number of shards")

    add_option = add_command("encode", _encode)
    add_option("--tokenizer", default=BYTE_BPE_FILE, help=_TOKENIZER_HELP)

    add_option = add_command("write-tokens", _write_tokens)
    add_option(
        "--end-id", type=int, required=True, help="the token that closes each document"
    )
    add_option(
        "--sequence-length",
        type=int,
        default=token_files.SEQUENCE_LENGTH,
        help="the tokens in a sequence",
    )
    add_option("--tokenizer", default=BYTE_BPE_FILE, help=_TOKENIZER_HELP)
    return parser


def _filter_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Mine rules from labelled URLs, and keep the pages that they allow."""
    classified = url_rules.classify_urls(
        pages, url_rules.mine_rules(pages.sparkSession.read.parquet(options.labelled))
    )
    return classified.where(classified["verdict"] == url_rules.ALLOW)


def _filter_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that are short, repetitive, or tokenization outliers for their language."""
    return quality.drop_low_quality(docs, options.vocabularies, options.deviations)


def _dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove duplicate chunks of lines from the documents."""
    return line_chunks.remove_repeated_chunks(docs, keep_first=not options.every_copy)


def _dedup_near(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(
        docs, options.shingle_words, options.threshold, options.recall
    )


def _dedup_strings(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add columns for the spans of long duplicate substrings and the bytes left after removing them."""
    return repeats.remove_repeats(docs, options.length)


def _decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, min_tokens=options.min_tokens
    )


def _replace_pii(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace PII and secrets with surrogate values derived from a secret key."""
    return privacy.replace_personal_data(docs, options.key_file.read_text().strip())


def _shard(docs: DataFrame, options: Namespace) -> None:
    """Write shards balanced by byte size, with identical texts in the same shard."""
    sharding.write_shards(docs, options.target, options.shards)


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the packed token ids of each text."""
    return bpe.encode(docs, options.tokenizer)


def _write_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write fixed-length token sequences to Arrow files for training."""
    token_files.write_token_files(
        docs, options.target, options.end_id, options.sequence_length, options.tokenizer
    )
