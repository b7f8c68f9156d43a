"""Boundary sets against plain lists, and rearranged texts against slices and round trips."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopframe.llm import fill_middle as fm


def test_every_kind_of_block_selects_what_a_list_would():
    draw = np.random.default_rng(2)
    runs, few = np.arange(70_000), np.sort(draw.choice(65_536, 300, replace=False))
    many = np.flatnonzero(draw.random(65_536) < 0.5)
    assert [type(fm._block(p)) for p in (runs[:65_536], few, many)] == [fm.Runs, fm.Listed, fm.Bits]
    mixed = np.concatenate([few, many + 65_536, runs + 5 * 65_536])
    for positions in (runs, few, many, mixed, np.array([0]), np.array([65_535, 65_536])):
        known = fm.BoundarySet(positions)
        assert [known.select(k) for k in range(0, len(positions), 97)] == positions[::97].tolist()
        assert known.select(len(positions) - 1) == positions[-1]
        with pytest.raises(IndexError):
            known.select(len(positions))


TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "a" * 200_000), (5, "one two"), (5, "one two"), (None, "no id"),
         (7, "holds <S> itself"), (8, "aé" * 70_000), *((i, f"é🙂 line {i}\n\nsecond <line {i * i}>\n" * (i % 5)) for i in range(10, 200))]


def test_parts_are_slices_and_texts_come_back(documents):
    rows = fm.fill_in_middle(documents(TEXTS), keep=("text", "score")).withColumn("back", fm.restored("form", "output")).collect()
    assert len(rows) == len(TEXTS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = row.text or ""
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
        first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert (row.back, row.units, row.score) == (text, len(text), "x")
        if text == "" or "<S>" in text or c % 100 >= 90:
            assert (row.form, row.output, row.prefix_units, row.middle_units) == ("plain", text, None, None)
        else:
            assert (row.prefix_units, row.middle_units) == (len(prefix), len(middle))
            assert row.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if d % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_lines_are_never_cut(documents):
    rows = fm.fill_in_middle(documents(TEXTS), keep=("text",), percent=100, suffix_first=0, unit="line").where("form = 'psm'")
    for row in rows.withColumn("parts", F.split("output", "<[PSM]>")).collect():
        _, prefix, suffix, middle = row.parts
        assert prefix + middle + suffix == row.text and row.units == len(row.text.splitlines())
        assert all(part == "" or part.endswith("\n") or row.text.endswith(part) for part in (prefix, middle))


def test_a_table_without_rows(documents):
    assert fm.fill_in_middle(documents([])).count() == 0
