"""Recovery of damaged CSV files against a reader that tries every line and run of lines in turn."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starforge.schema import USED_COLUMNS
from starforge.sources import damaged_csv
from starforge.sources.damaged_csv import numbered_lines, recover_csv, spanning_records
from starforge.sources.tables import MissingColumnError


def cells_of(text: str) -> list[str] | None:
    """The cells of a text, read letter by letter; None if a quoted cell is open or goes on after its end."""
    cells, i = [], 0
    while True:
        if text[i : i + 1] == '"':
            i, cell = i + 1, ""
            while True:
                if i >= len(text):
                    return None
                if text[i : i + 2] == '""':
                    cell, i = cell + '"', i + 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    cell, i = cell + text[i], i + 1
            if i < len(text) and text[i] != ",":
                return None
        else:
            end = min([k for k in (text.find(",", i), len(text)) if k >= 0])
            cell, i = text[i:end], end
            if "\n" in cell:
                return None
        cells.append(cell)
        if i >= len(text):
            return cells
        i += 1


def runs(lines: list[str], width: int) -> dict[int, int]:
    """First and last line (from 0) of every record, by trying all runs."""
    is_record = lambda a, b: len(cells_of("\n".join(lines[a : b + 1])) or []) == width
    found = {k: k for k in range(len(lines)) if is_record(k, k)}
    alone, k = set(found), 0
    while k < len(lines):
        for last in range(k + 1, len(lines)):
            if k in alone or last in alone:
                break
            if is_record(k, last):
                found[k] = last
                k = last
                break
        k += 1
    return found


def test_runs_of_lines_equal_trying_all(spark, tmp_path):
    # Made-up lines of quotes, commas and letters, most of them damaged.
    chosen = random.Random(7)
    pieces = ["a", ",", '"', '""', ',"', '",', "b,c", '"a\nb"', '",\n"', "\n"]
    text = "".join(chosen.choice(pieces) + ("\n" if chosen.random() < 0.3 else "") for _ in range(9000)) + "end"
    lines = text.split("\n")
    (tmp_path / "made_up.csv").write_text(text, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        numbered = numbered_lines(spark, str(tmp_path), 3, str(tmp_path / "lines")).cache()
        assert [r.line for r in numbered.orderBy("line_no").collect()] == lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    alone = {r.line_no - 1: r.line_no - 1 for r in numbered.where("cells is not null").collect()}
    spans = spanning_records(numbered.where("cells is null").select("line_no", "line"), 3, str(tmp_path / "spans")).collect()
    want = runs(lines, 3)
    got = alone | {r.first_line - 1: r.last_line - 1 for r in spans}
    assert len(spans) > 100 and got == want


def made_up_file(stray_on: set[int], end: str = "\n") -> tuple[str, list[list[str]]]:
    """Made-up records with line breaks, commas and quotes in their cells; a stray quote in those named."""
    rows, text = [], "\ufeff" + ",".join(["note", *USED_COLUMNS]) + end
    for k in range(300):
        row = [f"{k}", *[f"c{k}-{i}" for i in range(len(USED_COLUMNS))]]
        row[3] = ["", '12" PIPE ST', "two\nlines, one cell", 'said "so"\r\n\nthen "" left'][k % 4]
        row[9] = "again\n" if k % 8 == 2 else "x"
        rows.append(row)
        cells = ['"' + c.replace('"', '""') + '"' if c[:1] == '"' or set(c) & set(",\r\n") else c for c in row]
        text += ",".join(cells[:5] + ['"' * (k in stray_on) + cells[5]] + cells[6:]) + end
    return text, rows


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_stray_quote_costs_its_own_record(spark, tmp_path, end):
    stray = {0, 1, 57, 110, 111, 299}
    text, rows = made_up_file(stray, end)
    (tmp_path / "made_up.csv").write_bytes(text.encode())
    found = recover_csv(spark, str(tmp_path))
    got = found.records.orderBy("first_line").select(*USED_COLUMNS).collect()
    assert [list(r) for r in got] == [[c or None for c in r[1:]] for k, r in enumerate(rows) if k not in stray]
    kept = {line for r in found.records.select("first_line").collect() for line in r}
    damaged = {r.line_no: r.line for r in found.damaged.collect()}
    assert all(any(line.startswith(f"{k},") for line in damaged.values()) for k in stray) and not kept & set(damaged)


def test_header_and_empty_file(spark, tmp_path):
    (tmp_path / "short.csv").write_text("collision_id,crash_date\n1,2021-01-01\n")
    with pytest.raises(MissingColumnError, match="crash_time"):
        recover_csv(spark, str(tmp_path / "short.csv"))
    (tmp_path / "no_rows.csv").write_text(",".join(USED_COLUMNS) + "\n")
    found = recover_csv(spark, str(tmp_path / "no_rows.csv"))
    assert found.records.count() == found.damaged.count() == 0
    assert found.records.columns == ["first_line", *USED_COLUMNS]


def test_odd_quotes_are_what_leaves_a_cell(spark):
    texts = ["", '"', '""', '"""', 'a""b"c', 'a""b""', '""""', '","']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(damaged_csv.ODD_QUOTES)).collect()
    assert [r[0] for r in rows] == [False, True, False, True, True, False, False, True]
