"""Fernet column encryption and Avro event encoding.

The names, e-mail addresses and keys below are made up for the tests.
"""

from __future__ import annotations

import base64
import re
import hashlib
import hmac
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.errors import PySparkException

from plateflow.functions import fernet


# Published test vector of the Fernet specification.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = ("gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPg"
              "JobwOz7JcbmrR64jVmpU4IwqDA==")


def _one(spark, value):
    return spark.createDataFrame([(value,)], "s STRING")


def test_specification_vector(spark):
    token = fernet.encrypt_column(_one(spark, "hello"), "s", SPEC_KEY, now=499162800,
                                  iv_source=lambda n: bytes(range(16)) * (n // 16)).collect()[0].s
    assert token == SPEC_TOKEN
    assert fernet.decrypt_column(_one(spark, SPEC_TOKEN), "s", SPEC_KEY).collect()[0].s == "hello"


def test_known_answer_with_counting_key(spark):
    key = base64.urlsafe_b64encode(bytes(range(32)))
    token = fernet.encrypt_column(_one(spark, "hello"), "s", key, now=0,
                                  iv_source=lambda n: bytes(range(16)) * (n // 16)).collect()[0].s
    assert len(token) == 100
    assert hashlib.md5(token.encode()).hexdigest() == "3d0a527f334f01f7ea1b7c8982638697"


def _expected_length(text: str) -> int:
    b = len(text.encode("utf-8"))
    return 4 * math.ceil((73 + 16 * (b // 16)) / 3)


def test_round_trip_lengths_and_fresh_ivs(spark):
    key = fernet.generate_key()
    values = ["", "hello", "hello", "Zoë Ångström 李小龍", "x" * 5000, None, "  padded  "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, s STRING")
    enc = fernet.encrypt_column(df, "s", key).cache()
    tokens = [r.s for r in enc.orderBy("id").collect()]
    assert tokens[5] is None
    assert tokens[1] != tokens[2]
    for v, t in zip(values, tokens):
        if v is not None:
            assert len(t) == _expected_length(v) and "\n" not in t and "\r" not in t
            raw = base64.urlsafe_b64decode(t)
            signing = base64.urlsafe_b64decode(key)[:16]
            assert raw[0] == 0x80
            assert hmac.new(signing, raw[:-32], hashlib.sha256).digest() == raw[-32:]
    back = [r.s for r in fernet.decrypt_column(enc, "s", key).orderBy("id").collect()]
    assert back == values


@pytest.mark.parametrize("tamper", ["wrong_key", "flip", "truncate", "garbage"])
def test_bad_tokens_fail_with_one_error(spark, tamper):
    key = fernet.generate_key()
    token = fernet.encrypt_column(_one(spark, "secret"), "s", key).collect()[0].s
    if tamper == "wrong_key":
        use_key = fernet.generate_key()
    else:
        use_key = key
        raw = bytearray(base64.urlsafe_b64decode(token))
        if tamper == "flip":
            raw[30] ^= 1
            token = base64.urlsafe_b64encode(bytes(raw)).decode()
        elif tamper == "truncate":
            token = token[:-8]
        else:
            token = "not a token"
    with pytest.raises(PySparkException, match=fernet.INVALID_TOKEN_MESSAGE):
        fernet.decrypt_column(_one(spark, token), "s", use_key).collect()


def test_rejects_non_string_and_hides_key(spark):
    key = fernet.generate_key()
    with pytest.raises(TypeError):
        fernet.encrypt_column(spark.createDataFrame([(1,)], "n INT"), "n", key)
    enc = fernet.encrypt_column(_one(spark, "a"), "s", key)
    plan = enc._jdf.queryExecution().toString()
    raw = base64.urlsafe_b64decode(key)
    for secret in (key, raw[:16].hex(), raw[16:].hex(), raw[16:].hex().upper(),
                   raw[:16].hex().upper()):
        assert secret not in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=8))
def test_decrypt_undoes_encrypt(spark, values):
    key = fernet.generate_key()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, s STRING")
    back = fernet.decrypt_column(fernet.encrypt_column(df, "s", key), "s", key)
    assert [r.s for r in back.orderBy("id").collect()] == values


def test_match_values_are_equal_exactly_for_equal_texts(spark):
    # made-up contacts
    texts = ["a@x.example", "a@x.example", "A@x.example", " a@x.example", "e\u0301", "\u00e9", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    key, other = fernet.generate_key(), fernet.generate_key()
    first, second = ([r.m for r in fernet.with_match_value(rows, "t", "m", k).orderBy("i").collect()] for k in (key, other))
    assert first[0] == first[1] and len(set(first[:6])) == 5 and first[6:] == [None, None]
    assert not set(first[:6]) & set(second[:6])
    plan = fernet.with_match_value(rows, "t", "m", key)._jdf.queryExecution().toString()
    assert key not in plan and fernet._split_key(key)[0].hex() not in plan


def test_several_columns_share_one_python_step(spark, capsys):
    # made-up contacts
    people = spark.createDataFrame([("a@x.example", "1", None)], "email STRING, phone STRING, note STRING")
    key = fernet.generate_key()
    sealed = fernet.encrypt_columns(fernet.with_match_value(people, "email", "m", key), people.columns, key)

    def python_steps_over_rows(df):
        df.explain()
        inputs = re.findall(r"ArrowEvalPython.*\n(.*)", capsys.readouterr().out)
        return sum("Range" not in i for i in inputs)  # the keys come from a range of one row

    assert python_steps_over_rows(sealed) == 1
    plain = fernet.decrypt_columns(sealed, people.columns, key).drop("m")
    assert python_steps_over_rows(plain) == 1 and plain.collect() == people.collect()
