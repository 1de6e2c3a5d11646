"""Test utilities: synthetic datasets, brute-force reference implementations, and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.quality")
