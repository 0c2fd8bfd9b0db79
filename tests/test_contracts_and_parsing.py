"""Contract checks and the strict text parsers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.contracts import Contract, ContractError, Field, validate_contracts
from martlake.functions.parsing import date_prefix, parse_as, utc_date
from martlake.functions.text import normalize_name


def _contract(*fields: tuple) -> Contract:
    return Contract("t", tuple(Field(*f) for f in fields))


@pytest.mark.parametrize(
    "fields,status,detail",
    [
        ([("a", "decimal", True)], "type", "decimal"),
        ([("a", "string", True), ("b", "date")], "type", "date"),
        ([("a", "String", True)], "type", "String"),
        ([("a", None, True)], "parse", None),
        ([(None, "string", True)], "parse", None),
        ([("a", "string")], "key", None),
        ([], "key", None),
        ([("a", "string", True, True), ("b", "timestamp", False, True)], "date_ref", None),
        ([("a", "string", False, True), ("b", "timestamp", False, True)], "key", None),
    ],
)
def test_contract_checks_in_order(fields, status, detail):
    with pytest.raises(ContractError) as raised:
        _contract(*fields).validate()
    assert raised.value.status == status
    assert raised.value.detail == detail


def test_two_keys_and_both_long_names_are_accepted():
    contract = _contract(("a", "long", True), ("b", "bigint", True), ("c", "float"))
    assert contract.validate().key_fields == ["a", "b"]


def test_contract_from_json():
    text = '[{"Name": "id", "Type": "string", "IsPrimaryKey": true}, {"Name": "at", "Type": "timestamp", "IsDateRef": true}]'
    contract = Contract.from_json("t", text).validate()
    assert contract.date_ref_field == "at"
    with pytest.raises(ContractError) as raised:
        Contract.from_json("t", '{"Name": "id"}')
    assert raised.value.status == "parse"
    with pytest.raises(ContractError) as raised:
        Contract.from_json("t", '[{"Name": "id"}]')
    assert raised.value.status == "parse"


def test_validate_contracts_table_matches_the_object_checks(spark):
    rows = [
        ("ok", 1, "id", "string", True, None),
        ("ok", 2, "n", "long", None, None),
        ("bad_type", 2, "b", "boolean", True, None),
        ("bad_type", 1, "a", "Int", None, None),
        ("no_name", 1, None, "string", True, None),
        ("no_key", 1, "a", "string", False, None),
        ("two_dates", 1, "a", "timestamp", True, True),
        ("two_dates", 2, "b", "timestamp", None, True),
    ]
    df = spark.createDataFrame(
        rows, "contract_name string, position int, field_name string, field_type string, "
        "is_primary_key boolean, is_date_ref boolean"
    )
    got = {r.contract_name: (r.status, r.detail) for r in validate_contracts(df).collect()}
    assert got == {
        "ok": ("valid", None),
        "bad_type": ("type", "Int"),
        "no_name": ("parse", None),
        "no_key": ("key", None),
        "two_dates": ("date_ref", None),
    }


def test_date_prefix_ignores_time_and_rejects_impossible_dates(spark):
    cases = {
        "2021-03-04 10:56:33": dt.date(2021, 3, 4),
        "2021-3-4 9:05": dt.date(2021, 3, 4),
        "2021-03-04T23:00:00-05:00": dt.date(2021, 3, 4),
        "2021-03-04x": dt.date(2021, 3, 4),
        "2021-03-05": dt.date(2021, 3, 5),
        "2021": None,
        "2021-03": None,
        "": None,
        "junk": None,
        "2020-02-30 10:00:00": None,
        "2020-13-01": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", date_prefix(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_typed_parsers_are_strict(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["1", "+2", "-3", " 4", "one", "2147483648", "513,60", "1.5", ".5", "1e5", None]], "s string"
    )
    rows = {r.s: (r.i, r.d) for r in df.select("s", parse_as(F.col("s"), "int").alias("i"), parse_as(F.col("s"), "double").alias("d")).collect()}
    assert rows["1"] == (1, 1.0) and rows["+2"] == (2, 2.0) and rows["-3"] == (-3, -3.0)
    assert rows[" 4"] == (None, None) and rows["one"] == (None, None) and rows["513,60"] == (None, None)
    assert rows["2147483648"] == (None, 2147483648.0)
    assert rows["1.5"] == (None, 1.5) and rows[".5"] == (None, 0.5) and rows["1e5"] == (None, None)
    assert rows[None] == (None, None)


def test_timestamps_read_as_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2021-03-04 10:56:33",), ("2021-03-04",), ("soon",), ("2021-02-29 00:00:00",)], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [r.ms for r in df.select(F.unix_millis(parse_as(F.col("s"), "timestamp")).alias("ms")).collect()]
        days = [r.d for r in df.select(utc_date(parse_as(F.col("s"), "timestamp")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1614855393000, 1614816000000, None, None]
    assert days == [dt.date(2021, 3, 4), dt.date(2021, 3, 4), None, None]


def test_name_normalization():
    # Made-up spellings of one city name.
    assert normalize_name("  São   Paulo ") == "são paulo"
    assert normalize_name("SÃO PAULO") == "são paulo"
    assert normalize_name("Sao Paulo") != normalize_name("São Paulo")
    assert normalize_name(None) is None
