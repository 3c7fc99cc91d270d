"""CLI for corpus processing. Run ``python -m feedmill.llm <command> --help`` for usage."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill.cli import run_command
from feedmill.llm import plans
from feedmill.llm.near_duplicates import drop_near_duplicates
from feedmill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from feedmill.llm.pseudonyms import depseudonymize
from feedmill.llm.shingles import Similarity
from feedmill.llm.token_files import write_token_files

HELP = {
    "data_dir": "folder with documents.parquet and, as needed, labels, benchmark and pages",
    "documents": "Parquet path of documents with doc_id and text",
    "folder": "a new folder for the result",
    "tokenizer": "path of a tokenizers JSON file, which every executor can open",
    "end_id": "the id that follows each document",
    "pad_id": "the id that fills up a sequence",
    "window": "how many ids a sequence holds",
    "words": "how many words make a shingle",
    "percent": "the least Jaccard similarity of near duplicates",
}
PLANS = (
    plans.token_counts,
    plans.quality_scores,
    plans.quality_verdicts,
    plans.url_verdicts,
    plans.duplicate_components,
    plans.benchmark_overlap,
    plans.pseudonymized_documents,
    plans.balanced_shards,
)


def deduplicate(
    spark: SparkSession, documents: str, folder: str, words: int = 5, percent: int = 80
) -> None:
    """Write the deduplicated corpus, keeping one document per near-duplicate cluster."""
    deduplicated = drop_near_duplicates(
        spark.read.parquet(documents), Similarity(words, percent)
    )
    deduplicated.write.parquet(folder)


def restore_personal_data(spark: SparkSession, documents: str, folder: str) -> None:
    """Reverse pseudonymization using the original key and write the restored documents."""
    depseudonymize(
        spark.read.parquet(documents), plans.get_pseudonym_key(spark)
    ).write.parquet(folder)


def write_tokens(
    spark: SparkSession, documents: str, folder: str, tokenizer: str, end_id: int
) -> None:
    """Write the documents' token ids as flat files that a training job can memory-map."""
    write_token_files(spark.read.parquet(documents), folder, tokenizer, end_id)


def write_sequences(
    spark: SparkSession,
    documents: str,
    folder: str,
    tokenizer: str,
    end_id: int,
    pad_id: int,
    window: int = plans.CONTEXT_TOKENS,
) -> None:
    """Pack the documents into training sequences and write one row per sequence."""
    chunks = tokenize_and_split(
        spark.read.parquet(documents), tokenizer, end_id, window
    )
    assemble_sequences(pack_pieces(chunks, window), window, pad_id).write.parquet(
        folder
    )


def _writing(plan: Callable[[SparkSession, str], DataFrame]) -> Callable[..., None]:
    def command(spark: SparkSession, data_dir: str, folder: str) -> None:
        plan(spark, data_dir).write.parquet(folder)

    command.__name__, command.__doc__ = plan.__name__, inspect.getdoc(plan)
    return command


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus commands."""
    jobs = (
        *map(_writing, PLANS),
        deduplicate,
        restore_personal_data,
        write_tokens,
        write_sequences,
    )
    run_command(
        "feedmill.llm",
        {job.__name__.replace("_", "-"): job for job in jobs},
        HELP,
        argv,
    )


if __name__ == "__main__":
    main()
