"""CSV files that describe themselves."""

from __future__ import annotations

import os
import tempfile

from martkit.plans.catalogue_import import import_csv_tables
from martkit.sources.delimited import read_self_described, unique_names

LINES = ('"Na(me",whole,Big,half,day,none,code,na me\n'
         '"a ""b"", c\nd\r\n",1,99999999999999999999,1,2024-01-01,,007a,x\n'
         ' é ,-2,1,.5e3,,"",1,\n'
         ',,,,,,,\n')


def _folder(scratch, *texts):
    folder = tempfile.mkdtemp(dir=scratch)
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"{i}.csv"), "w", newline="") as f:
            f.write(text)
    return folder


def test_types_come_from_all_values_and_text_stays(spark, scratch):
    df = read_self_described(spark, _folder(scratch, LINES))
    assert dict(df.dtypes) == {"Na_me": "string", "whole": "bigint", "Big": "double", "half": "double", "day": "string", "none": "string", "code": "string", "na_me_2": "string"}
    assert [tuple(r) for r in df.collect()] == [('a "b", c\nd\r\n', 1, 1e20, 1.0, "2024-01-01", None, "007a", "x"), (" é ", -2, 1.0, 500.0, None, None, "1", None), (None,) * 8]


def test_a_late_value_in_another_file_decides(spark, scratch):
    folder = _folder(scratch, "a,b\n1,1\n", "a,b\n2,1.5\n1,1\n1,1\n")
    found = import_csv_tables(spark, {"numbers": folder, "headed": _folder(scratch, "x y\n")}, "csv_test")
    assert {tuple(r) for r in found.collect()} == {("numbers", 1, "a", "BIGINT", 4, 2), ("numbers", 2, "b", "DOUBLE", 4, 2), ("headed", 1, "x_y", "STRING", 0, 0)}
    assert spark.table("csv_test.numbers").count() == 4


def test_names_are_told_apart():
    assert unique_names(["a b", "A_B", "a-b", "a_b_2"]) == ["a_b", "A_B_2", "a_b_3", "a_b_2_2"]
