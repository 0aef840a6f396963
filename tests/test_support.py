"""Tests for the shared test helpers."""

import pytest

from tests.support import get_test_data_dir


def test_unset_test_data_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(RuntimeError, match="set TEST_DATA_DIR"):
        get_test_data_dir()
