"""Calldata decoding without ABIs, as Spark joins and array expressions.

A call's ``functionName`` is its signature with parameter names, e.g.
``transfer(address to, uint256 amount)``. Signatures are parsed once per
distinct name into a small table, which is joined back to the calls. Static
ABI parameters are 32-byte words after the 4-byte selector, so parameter ``i``
is the 64 hex characters at offset ``10 + 64 i`` of ``input``.

Types are matched by substring, in this order: ``address`` -> ``0x`` plus the
word's last 40 characters; ``int`` -> the word as an unsigned 256-bit integer
(signed types never go negative); ``bool`` -> non-zero; ``bytes`` that is
neither bare nor an array -> ``0x`` plus the word; anything else (strings,
dynamic bytes, arrays of non-addresses) -> the raw offset word. A tuple
signature is cut at its first ')'; dynamic data is never followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.functions.text import json_string, strip_whitespace
from chainledger.functions.uint256 import is_hex_word, is_zero_word, uint256_text, word_to_double

SELECTOR_CHARS = 10  # '0x' and the 8-hex-digit selector
WORD_CHARS = 64

# Marker texts that replace a value which cannot be decoded.
SHORT_WORD_PREFIX = "Error: chunk too short ("
BAD_HEX_PREFIX = "Failed to decode: invalid literal for int() with base 16: '"
FAILED_PREFIX = "Failed to decode: "
POINTER_PREFIX = "Raw/Pointer: 0x"

# Parameter names the transfer resolution reads, in lookup order for the amount.
RESOLVED_NAMES = ("to", "from", "value", "amount")


# --- signatures -------------------------------------------------------------

def signature_params(function_names: DataFrame) -> DataFrame:
    """One row per distinct signature and parameter: position, type and name.

    The parameter list is the text between the first '(' and the next ')'. It
    is split on ',', each piece stripped and split on single spaces: the first
    part is the type, the last the name, and a lone part is named
    ``param_<position>``. Signatures without parameters give no rows.
    """
    names = (
        function_names.select(F.lower("functionName").alias("functionName"))
        .where(F.col("functionName").isNotNull())
        .distinct()
    )
    inner = F.regexp_extract("functionName", r"\((.*?)\)", 1)
    pieces = (
        names.where(strip_whitespace(inner) != F.lit(""))
        .select("functionName", F.posexplode(F.split(inner, ",")).alias("position", "piece"))
    )
    parts = F.split(strip_whitespace(F.col("piece")), " ")
    return pieces.select(
        "functionName",
        F.col("position").cast("int").alias("position"),
        F.element_at(parts, 1).alias("param_type"),
        F.when(F.size(parts) >= 2, F.element_at(parts, -1))
        .otherwise(F.concat(F.lit("param_"), F.col("position").cast("string")))
        .alias("param_name"),
    )


def signature_plans(params: DataFrame) -> DataFrame:
    """One row per signature: its decoding plan.

    ``params`` is the ordered parameter list. A repeated name is written once
    in the JSON object, at its first position with the value of its last, so
    each parameter carries ``emit`` (it is the last of its name) and
    ``key_rank`` (first position of its name). For each of the names the
    transfer resolution reads there is a struct of the last position and the
    type with that name.
    """
    by_name = params.groupBy("functionName", "param_name").agg(
        F.min("position").alias("key_rank"), F.max("position").alias("last_position")
    )
    ranked = params.join(by_name, ["functionName", "param_name"])
    entry = F.struct(
        F.col("position"),
        F.col("param_type"),
        F.col("param_name"),
        (F.col("position") == F.col("last_position")).alias("emit"),
        F.col("key_rank"),
    )
    roles = [
        F.max(F.when(F.col("param_name") == F.lit(name), F.struct("position", "param_type"))).alias(f"{name}_param")
        for name in RESOLVED_NAMES
    ]
    return ranked.groupBy("functionName").agg(F.array_sort(F.collect_list(entry)).alias("params"), *roles)


def with_plans(calls: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach each call's signature plan; calls whose name has no parameters get nulls.

    A few signatures name most calls, so the plans, one for each distinct signature,
    go to the calls: a shuffle by name would give one task all calls of a common one.
    """
    return calls.join(F.broadcast(plans), "functionName", "left")


# --- words ------------------------------------------------------------------

def has_calldata(input_hex: Column) -> Column:
    """Input long enough to hold a selector; shorter or null input decodes to nothing."""
    return F.coalesce(F.length(input_hex) >= SELECTOR_CHARS, F.lit(False))


def word_at(input_hex: Column, position: Column) -> Column:
    """Up to 64 characters of ``input`` at parameter ``position`` (0-based)."""
    start = (position * WORD_CHARS + SELECTOR_CHARS + 1).cast("int")
    return input_hex.substr(start, F.lit(WORD_CHARS))


def is_full_word(word: Column) -> Column:
    return F.length(word) == F.lit(WORD_CHARS)


def _kind(param_type: Column, word: Column) -> Column:
    """Which decoding branch applies, by substring tests on the type, in order."""
    return (
        F.when(~is_full_word(word), F.lit("short"))
        .when(param_type.contains("address"), F.lit("address"))
        .when(param_type.contains("int"), F.lit("int"))
        .when(param_type.contains("bool"), F.lit("bool"))
        .when(
            param_type.contains("bytes") & ~param_type.contains("[") & (param_type != F.lit("bytes")),
            F.lit("bytes"),
        )
        .otherwise(F.lit("pointer"))
    )


def decode_address(word: Column) -> Column:
    return F.concat(F.lit("0x"), F.substring(word, WORD_CHARS - 40 + 1, 40))


def _decoded_text(kind: Column, word: Column) -> Column:
    """The value of a word as text: exact decimal digits, ``true``/``false``, hex, or an error marker."""
    bad_hex = F.concat(F.lit(BAD_HEX_PREFIX), word, F.lit("'"))
    return (
        F.when(kind == "short", F.concat(F.lit(SHORT_WORD_PREFIX), word, F.lit(")")))
        .when(kind == "address", decode_address(word))
        .when(kind == "int", F.coalesce(uint256_text(word), bad_hex))
        .when(
            kind == "bool",
            F.when(is_hex_word(word), F.when(is_zero_word(word), F.lit("false")).otherwise(F.lit("true"))).otherwise(bad_hex),
        )
        .when(kind == "bytes", F.concat(F.lit("0x"), word))
        .otherwise(F.concat(F.lit(POINTER_PREFIX), word))
    )


def with_decoded(params: DataFrame) -> DataFrame:
    """Add ``decoded``, the value as text, to rows of ``param_type`` and ``word``."""
    return params.withColumn("decoded", _decoded_text(_kind(F.col("param_type"), F.col("word")), F.col("word")))


def explode_params(calls: DataFrame) -> DataFrame:
    """One row per call and signature parameter, with the parameter's word in place of the whole input.

    The words are cut before the rows are made, so that no row carries the input.
    """
    words = F.transform(F.when(has_calldata(F.col("input")), F.col("params")), lambda p: F.struct(
        p["position"].alias("position"), p["param_name"].alias("param_name"), p["param_type"].alias("param_type"),
        word_at(F.col("input"), p["position"]).alias("word")))
    return calls.select(*[c for c in calls.columns if c not in ("input", "params")], F.inline(words))


def decoded_call_params(calls_with_plans: DataFrame) -> DataFrame:
    """One row per decoded parameter of every call: word and decoded text."""
    exploded = explode_params(calls_with_plans.select("token", "hash", "input", "params"))
    return with_decoded(exploded).select(
        "token", "hash", "position", "param_name", "param_type", "word", "decoded"
    )


def params_json(params: Column, input_hex: Column) -> Column:
    """'{"name": value, ...}' of a call's parameters, decoded inside the array that lists them.

    Integers and booleans are unquoted; other values, including the error
    markers for short and non-hex words, are strings.
    """
    words = F.transform(F.filter(params, lambda p: p["emit"]), lambda p: F.struct(
        p["key_rank"].alias("key_rank"), p["param_name"].alias("name"), p["param_type"].alias("type"),
        word_at(input_hex, p["position"]).alias("word")))
    kinds = F.transform(F.array_sort(words), lambda p: F.struct(
        p["name"].alias("name"), p["word"].alias("word"), _kind(p["type"], p["word"]).alias("kind")))
    values = F.transform(kinds, lambda p: F.struct(
        p["name"].alias("name"), (p["kind"].isin("int", "bool") & is_hex_word(p["word"])).alias("plain"),
        _decoded_text(p["kind"], p["word"]).alias("text")))
    fragments = F.transform(values, lambda p: F.concat(
        json_string(p["name"]), F.lit(": "), F.when(p["plain"], p["text"]).otherwise(json_string(p["text"]))))
    return F.concat(F.lit("{"), F.array_join(fragments, ", "), F.lit("}"))


def with_decoded_params(calls_with_plans: DataFrame) -> DataFrame:
    """Add ``decoded_params``, the call's parameters as a JSON object text, in place of its signature plan.

    A call without parameters, or with input too short to hold a selector, gets ``{}``.
    """
    kept = [c for c in calls_with_plans.columns if c != "params" and not c.endswith("_param")]
    decoded = F.when(has_calldata(F.col("input")), params_json(F.col("params"), F.col("input")))
    return calls_with_plans.select(*kept, F.coalesce(decoded, F.lit("{}")).alias("decoded_params"))


# --- reading stored parameters ---------------------------------------------

def json_field(json_text: Column, key: str) -> Column:
    """The value of ``key`` in a stored decoded-parameter object, as text.

    Integers keep all their digits, booleans read 'true'/'false'; a missing
    key, empty or invalid JSON gives null.
    """
    return F.get_json_object(json_text, f"$['{key}']")


def transfer_fields(decoded: DataFrame) -> DataFrame:
    """Recipient, owner and raw amount as Silver resolution reads them from stored JSON."""
    return decoded.select(
        "token",
        "hash",
        json_field(F.col("decoded_params"), "to").alias("dec_to"),
        json_field(F.col("decoded_params"), "from").alias("dec_from"),
        F.coalesce(json_field(F.col("decoded_params"), "value"), json_field(F.col("decoded_params"), "amount")).alias(
            "dec_amount"
        ),
    )


# --- direct role lookups for the transfer fast path -------------------------

def role_word(role: str) -> Column:
    """The word of the last parameter named ``role``, or null."""
    param = F.col(f"{role}_param")
    return F.when(has_calldata(F.col("input")) & param.isNotNull(), word_at(F.col("input"), param["position"]))


def role_address(role: str) -> Column:
    """The decoded address of parameter ``role`` when it decoded to an address, else null."""
    word = role_word(role)
    is_address = F.col(f"{role}_param")["param_type"].contains("address") & is_full_word(word)
    return F.when(is_address, decode_address(word))


def role_amount_word(role: str) -> Column:
    """The hex word of parameter ``role`` when it decoded to an integer, else null."""
    word = role_word(role)
    ptype = F.col(f"{role}_param")["param_type"]
    usable = ~ptype.contains("address") & ptype.contains("int") & is_hex_word(word)
    return F.when(usable, word)


def amount_word() -> Column:
    """The usable integer word of 'value', else of 'amount', else null."""
    return F.coalesce(role_amount_word("value"), role_amount_word("amount"))


def amount_as_double() -> Column:
    return word_to_double(amount_word())
