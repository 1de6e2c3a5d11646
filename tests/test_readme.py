"""Tests that the README examples run as written."""

from __future__ import annotations

import re
import runpy
from pathlib import Path

from shardfit.sources.tables import read_table


def test_examples_run(spark, odd_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    script = tmp_path / "examples.py"
    text_folder = tmp_path / "text"
    script.write_text("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)))
    text_folder.mkdir()
    (text_folder / "train.txt").write_text("+1 1:0.5 3:2\n-1 2:1.5\n")

    points_df = read_table(spark, odd_dir, "dense_points")
    init_globals = {
        "spark": spark,
        "points": points_df,
        "text_folder": str(text_folder),
        "output": str(tmp_path),
    }
    script_globals = runpy.run_path(str(script), init_globals, run_name="__main__")
    assert (
        script_globals["scored"].count()
        == script_globals["predictions"].count()
        == points_df.count()
    )
    assert script_globals["objectives"] == sorted(
        script_globals["objectives"], reverse=True
    )
