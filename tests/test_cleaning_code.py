"""The cleaning stage stays within what the JVM compiles, so that its time per line is that of compiled code."""

from __future__ import annotations

import re

from starforge.operators.cleaning import clean_collisions, clean_images
from starforge.session import stage
from tests.fixtures import csv_extract

# The JVM never compiles longer methods, in bytes, and interprets them instead.
LONGEST_COMPILED = 8000


def test_generated_methods_are_compiled(spark, tmp_path, capsys):
    raw = stage(csv_extract(spark), str(tmp_path / "extract"))
    for clean in (clean_collisions, clean_images):
        clean(raw).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= LONGEST_COMPILED
