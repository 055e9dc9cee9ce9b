"""Calldata of made-up calls decoded to JSON."""

import json

from pyspark.sql import functions as F

from chainledger.operators import calldata

PERSON = "ab" * 20


def test_decoded_params_as_json(spark):
    word = "{:064x}".format
    cases = {
        "all(address to, uint256 n, bool ok, bytes32 id, string s)": (
            "0" * 24 + PERSON + word(1 << 200) + word(1) + "cd" * 32 + word(160),
            {"to": "0x" + PERSON, "n": 1 << 200, "ok": True, "id": "0x" + "cd" * 32, "s": "Raw/Pointer: 0x" + word(160)}),
        "twice(uint256 x, bool y, uint256 x)": (word(1) + word(0) + word(3), {"x": 3, "y": False}),
        "unnamed(uint256)": ("12", {"param_0": "Error: chunk too short (12)"}),
        "unreadable(uint256 a)": ("z" * 64, {"a": f"Failed to decode: invalid literal for int() with base 16: '{'z' * 64}'"}),
        "nothing()": (word(1), {}),
    }
    rows = [("T", str(i), name, "0x12345678" + words) for i, (name, (words, _)) in enumerate(cases.items())]
    rows += [("T", "short", "unnamed(uint256)", "0x"), ("T", "none", None, None)]
    calls = spark.createDataFrame(rows, "token string, hash string, functionName string, input string")
    planned = calldata.with_plans(calls, calldata.signature_plans(calldata.signature_params(calls)))
    got = {row["hash"]: row["decoded_params"] for row in calldata.with_decoded_params(planned).collect()}
    expected = {str(i): wanted for i, (_, wanted) in enumerate(cases.values())} | {"short": {}, "none": {}}
    assert {key: json.loads(text) for key, text in got.items()} == expected
    assert list(json.loads(got["1"])) == ["x", "y"]

    params = calldata.decoded_call_params(planned)
    assert "input" not in params.columns and params.count() == 10


def test_calls_of_a_common_signature_stay_spread_over_tasks(spark):
    rows = [("transfer(address to, uint256 value)", i) for i in range(40)]
    calls = spark.createDataFrame(rows, "functionName string, id int").repartition(4)
    plans = calldata.signature_plans(calldata.signature_params(calls))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        planned = calldata.with_plans(calls, plans).select("params", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(planned) == 40 and all(len(row["params"]) == 2 for row in planned)
    assert len({row["task"] for row in planned}) == 4
