"""The package stands alone: no imports of check helpers, no fixed data paths."""

from __future__ import annotations

import ast
import pathlib

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "macroseries"


def _modules():
    return sorted(PACKAGE.rglob("*.py"))


def test_package_names_no_data_folder():
    for path in _modules():
        text = path.read_text()
        assert "/root/" not in text and "testdata" not in text, path
