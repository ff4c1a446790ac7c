"""Which lines are one record, and which records and keys are equal, on made-up lines."""

import decimal
import json

import pytest

from stagecraft.functions import records


def read(spark, lines):
    df = records.with_record_and_key(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string"))
    return [(r.record, r.id) for r in df.orderBy("n").collect()]


@pytest.mark.parametrize("same", [
    ["1", "1.0", "1e0", "10e-1", "0.1E1", "100E-2", "1.000"], ["100", "1e2", "1E+2", "100.00"], ["-0.00015", "-1.5e-4", "-15E-5"], ["0", "0.0", "0e5", "-0", "-0.0"],
    ["1" + "0" * 50, "1e50"], ["2.5e10", "25000000000"], ["0.00000000000000000001", "1e-20"],
])
def test_equal_numbers_are_one_record_and_one_key(spark, same):
    got = read(spark, [f'{{"id": {n}, "v": [{n},{{"w":{n} }}], "text": "{n} 1e2 \\\\ \\" -1.0"}}'.replace(f'"{n} 1', '"1') for n in same])
    assert len(set(got)) == 1
    value = json.loads(got[0][0], parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    assert value["id"] == value["v"][0] == value["v"][1]["w"] == decimal.Decimal(same[0]) and value["text"] == '1e2 \\ " -1.0'
    assert decimal.Decimal(got[0][1]) == decimal.Decimal(same[0]) and "e" not in got[0][1].lower()


def test_text_keys_stay_as_they_are(spark):
    got = read(spark, ['{"id":"1e2","v":1e2}', '{"id":"1.0","v":1}', '{"id":1.5,"v":3e-1}', '{"id":null,"v":1e1}', '{"ID":1e1}'])
    assert [k for _, k in got] == ["1e2", "1.0", "1.5", None, None]


@pytest.mark.parametrize("line", ['{"id":1} {"id":2}', '{"id":1},{"id":2}', '{"id":1}]', '{"id":1}}', '{"id":1} x', "[1]", "{", "", " ", "null", "7", None])
def test_what_is_not_one_object_has_no_record(spark, line):
    assert read(spark, [line]) == [(None, None)]


def test_layout_does_not_matter(spark):
    a, b = read(spark, [' {"id":1, "a":{"y":2,"x":"\\u00e9"}}\t\r', '{"a":{"x":"é","y":2},"id":1}'])
    assert a == b
