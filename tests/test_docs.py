"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from quillgauge.cli.commands import COMMANDS
from quillgauge.plans import all_queries

ROOT = Path(__file__).parents[1]


def test_readme_mentions_every_command():
    readme = (ROOT / "README.md").read_text()
    assert [
        command
        for command in COMMANDS
        if command.__name__.replace("_", "-") not in readme
    ] == []
