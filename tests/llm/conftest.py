from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="package", autouse=True)
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use few shuffle partitions and a small Arrow batch size so that every task processes multiple batches."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="package")
def odd_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="package")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="package")
def tokenizer() -> Tokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds word_bpe_49k.json")
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
