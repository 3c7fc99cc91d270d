"""End-to-end tests for the corpus CLI commands."""

import pytest

from feedmill.llm.__main__ import main
from feedmill.llm.encoding import tokenizer_path
from feedmill.llm.plans import PSEUDONYM_KEY_SETTING
from feedmill.llm.token_files import read_token_files
from feedmill.session import settings
from tests.llm.corpus import token_ids_to_bytes, library_ids, write_corpus
from tests.support import rows_of

# The email address is fictitious.
TEXT = "Write to jo@mail.example.com today."


def test_help_lists_plans_and_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"duplicate-components", "write-sequences"} <= set(
        capsys.readouterr().out.split()
    )


def test_writes_token_files_and_sequences(spark, tmp_path):
    write_corpus(tmp_path, documents=[(1, TEXT)])
    options = f"--documents {tmp_path}/documents.parquet --end-id 7"
    options += f" --tokenizer {tokenizer_path('word_bpe_49k.json')}"
    main(f"write-tokens {options} --folder {tmp_path}/tokens".split())
    main(
        f"write-sequences {options} --folder {tmp_path}/packed --pad-id 0 --window 30".split()
    )
    token_ids = library_ids(TEXT, 7)
    assert rows_of(read_token_files(spark, f"{tmp_path}/tokens"), "ids") == [
        (token_ids_to_bytes(token_ids),)
    ]
    padded = token_ids_to_bytes(token_ids + [0] * (30 - len(token_ids)))
    assert rows_of(spark.read.parquet(f"{tmp_path}/packed"), "ids") == [(padded,)]


def test_pseudonymization_round_trip(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, TEXT)])
    pseudonymized_dir = f"{data_dir}/hidden"
    restored_dir = f"{data_dir}/back"
    with settings(spark, {PSEUDONYM_KEY_SETTING: "made-up key"}):
        main(
            f"pseudonymized-documents --data-dir {data_dir} --folder {pseudonymized_dir}".split()
        )
        main(
            f"restore-personal-data --documents {pseudonymized_dir} --folder {restored_dir}".split()
        )
    assert (
        spark.read.parquet(pseudonymized_dir).first().text
        != spark.read.parquet(restored_dir).first().text
        == TEXT
    )
