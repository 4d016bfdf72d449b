"""Tests for the corpus query CLI."""

from roomtally.llm.__main__ import main
from tests.support import read_table


def test_cli_writes_full_query_result(sample_tables, tmp_path):
    main(
        [
            "license_labels",
            "--tables",
            sample_tables,
            "--output",
            f"{tmp_path}/labels.parquet",
        ]
    )
    assert len(read_table(str(tmp_path), "labels")) == len(
        read_table(sample_tables, "documents")
    )
