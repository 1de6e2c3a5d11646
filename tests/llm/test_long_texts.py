"""Tests that multi-megabyte texts are processed in full. Pipeline operators are covered in test_pipeline.py."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shardfit.llm.quality import judge_by_own_bands
from shardfit.llm.spelling import extract_word_occurrences
from shardfit.llm.suffix_dedup import remove_repeated_strings
from shardfit.llm.token_files import read_token_files, write_token_files
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text

PASSAGE = generate_text(1, 80, "bb")


@pytest.fixture(scope="module")
def text():
    return f"{PASSAGE}<{generate_text(2, 400_000)}>{PASSAGE}"


@pytest.fixture(scope="module")
def docs(spark, text):
    return create_documents_df(spark, [(1, text)])


def test_removes_passage_repeated_at_start_and_end(docs, text):
    removed_spans = remove_repeated_strings(docs).select("removed").first().removed
    assert removed_spans == [(0, len(PASSAGE)), (len(text) - len(PASSAGE), len(text))]


def test_all_words_are_counted(docs, text):
    assert judge_by_own_bands(docs).first()[1:8] == (
        *brute_force.quality_counts(text),
        False,
        True,
    )
    assert dict(
        extract_word_occurrences(docs).groupBy("word").count().collect()
    ) == Counter(brute_force.latin_tokens(text))


def test_token_files_round_trip_all_ids(spark, tokenizer, docs, text, tmp_path):
    write_token_files(docs, f"{tmp_path}/tokens")
    token_ids = np.frombuffer(
        read_token_files(spark, f"{tmp_path}/tokens").first().ids, "<u4"
    )
    assert token_ids.tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]
