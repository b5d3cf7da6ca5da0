"""Tests for the training, scoring and live prediction jobs on sample data. Jobs reuse stages via a shared output directory."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from payvigil.cli import main
from payvigil.evaluation.decisions import Cutoffs, propose_cutoffs, two_stage_policy
from payvigil.features.encodings import ATTEMPT_ENCODINGS
from payvigil.jobs import training
from payvigil.sources.stored import StoredTable
from payvigil.sources.tables import read_table
from tests.support import (
    write_csv_files,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("run"))


@pytest.fixture
def without_fitting(monkeypatch):
    monkeypatch.setattr(training, "train_ensemble", None)


def read_prediction_lines(spark, output_dir: str) -> list[str]:
    part_files = Path(StoredTable(spark, f"{output_dir}/verdicts").latest()).glob(
        "*.csv"
    )
    lines_per_file = [part_file.read_text().splitlines() for part_file in part_files]
    assert {lines[0] for lines in lines_per_file} == {"id_user,is_fraud"}
    return sorted(line for lines in lines_per_file for line in lines[1:])


def read_table_rows(data_dir: str, *table_names: str) -> list[list[dict]]:
    return [
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in table_names
    ]


def test_train_fails_on_unparseable_timestamp(spark, tiny_dir, tmp_path, capsys):
    write_csv_files(tiny_dir, tmp_path)
    with (tmp_path / "test_transactions.csv").open("a") as file:
        file.write("1,yesterday,,,,,,,,,,,\n")
    assert main(["train", str(tmp_path), str(tmp_path / "out")], spark) == 1
    assert "test_transactions.csv has an unreadable time" in capsys.readouterr().err
