"""Tests that the examples in the shardfit.llm README run as written."""

from __future__ import annotations

import re
import runpy
from importlib.resources import files

from tests.llm.corpora import create_documents_df, generate_text


def test_examples_run(spark, tokenizer, tmp_path):
    readme = files("shardfit.llm").joinpath("README.md").read_text(encoding="utf-8")
    script = tmp_path / "examples.py"
    script.write_text("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)))
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(1, 80)),
            (2, "too short"),
            (42, f"{generate_text(1, 80)} {generate_text(42, 60)}"),
        ],
    )
    pages = spark.range(2).selectExpr(
        "'https://example.org/' || if(id = 0, 'ads/', 'news/') AS url"
    )
    input_dfs = {
        "docs": docs,
        "pages": pages,
        "embeddings": spark.range(2).selectExpr("array(id, id) AS embedding"),
    }
    script_globals = runpy.run_path(
        str(script), {"spark": spark, "output": str(tmp_path), **input_dfs}
    )
    assert sorted(map(tuple, script_globals["unique"].collect())) == [
        (1, generate_text(1, 80)),
        (42, generate_text(42, 60)),
    ]
    assert (
        script_globals["one"].count()
        == script_globals["sequences"].count()
        == script_globals["allowed"].count()
        == 1
    )
    assert sorted(
        round(row.whitened[0], 9) for row in script_globals["whitened"].collect()
    ) == [-1, 1]
