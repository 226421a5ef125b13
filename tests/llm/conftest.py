"""Fixtures for the corpus operators: vocabulary files and made-up documents."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with a column whose name clashes with the operators' own."""

    def build(rows):
        return spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id bigint, text string, id string")

    return build
