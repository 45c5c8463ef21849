"""Test column expressions on synthetic strings, many of them deliberately malformed."""

import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from reelwright.functions.common import half_up_ratio
from reelwright.functions.ids import derived_uuid
from reelwright.functions.json_text import escaped_length, json_fields, json_object
from reelwright.functions.stemming import stem
from reelwright.functions.text import terms
from reelwright.functions.times import parse_access_time, parse_iso_time
from reelwright.functions.urls import url_parameter
from reelwright.operators.dispatch import cap_days
from reelwright.session import create_small_df
from tests.comparison import values

NON_OBJECT_JSON = [
    None,
    "",
    "null",
    "7",
    '""',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{}',
    '{"a": 1}, {}',
    '{"a": 1}]',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"b": [1,}, "a": 1}',
]


@pytest.fixture
def evaluate(spark):
    def run(column_fn, texts) -> dict:
        df = create_small_df(spark, [{"text": text} for text in texts], "text STRING")
        return dict(
            values(df.withColumn("result", column_fn(col("text"))), "text", "result")
        )

    return run


@pytest.mark.parametrize("read", [json_object, lambda text: json_fields(text, ["a"])])
def test_json_parsers_accept_only_a_single_well_formed_object(evaluate, read):
    expected = dict.fromkeys(NON_OBJECT_JSON, False) | dict.fromkeys(
        ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}'], True
    )
    assert evaluate(lambda text: read(text).isNotNull(), expected) == expected


def test_json_fields_preserves_strings_and_returns_other_values_as_json(evaluate):
    expected = {
        '{"a": " x\\n"}': " x\n",
        '{"a": 1.0}': "1.0",
        '{"a": true}': "true",
        '{"b": "1.5,", "c": -7, "a": [0.1000 , 2E+400, false]}': "[0.1000,2E+400,false]",
        **dict.fromkeys(
            ['{"a": 01.5}', '{"a": 1.}', '{"a": 1, 1.5: 2}', '{"a": 1.5 2.5}']
        ),
        '{"a": {"z": [1], "b": null}}': '{"z":[1],"b":null}',
        '{"a": null}': None,
        '{"A": 1, "b": {"a": 2}}': None,
    }
    assert evaluate(lambda text: json_fields(text, ["a"])["a"], expected) == expected


def test_escaped_length_counts_utf16_units(evaluate):
    expected = {"": 0, "ab": 2, "aé": 7, "🎬": 12}
    assert evaluate(escaped_length, expected) == expected


def test_parses_iso_timestamps(evaluate):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    valid = [
        "2025-03-01T12:00:00",
        "2025-03-01T12:00Z",
        "2025-03-01T15:00:00+03:00",
        "2025-03-01 07:00:00,0-0500",
    ]
    valid.append("20250301T130000+01")
    invalid = ["", "2025", "now", "1740830400", "01.03.2025 12:00"]
    invalid += ["2025-02-30T10:00:00Z", "2025-03-01T12:00:00 CET"]
    expected = dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    expected["2025-03-01T12:00:00.000001Z"] = noon.replace(microsecond=1)
    assert evaluate(parse_iso_time, expected) == expected


def test_parses_access_log_timestamps(evaluate):
    expected = {"01/Mar/2025:15:00:00 +0300": datetime(2025, 3, 1, 12, tzinfo=UTC)}
    expected |= dict.fromkeys(
        [
            "01/Mrz/2025:12:00:00 +0000",
            "30/Feb/2025:12:00:00 +0000",
            "01/Mar/2025:12:00:00",
        ]
    )
    assert evaluate(parse_access_time, expected) == expected


def test_extracts_url_query_parameters(evaluate):
    expected = {
        "/s?q=a+b%2Bc&q=second": "a b+c",
        "/s?faq=no&q=%D1%8F": "я",
        "/s?q=100%&x=1": "100%",
        "/s?q=%zz%41": "%zzA",
        "/s?q=a=b?c": "a=b?c",
        "/s?%71=encoded": "encoded",
        "/s?q": "",
        "/s?x=1": None,
        "/q=1": None,
    }
    assert evaluate(lambda uri: url_parameter(uri, "q"), expected) == expected


def test_derived_ids_are_version_5_uuids(evaluate):
    expected = {
        name: str(uuid.uuid5(uuid.NAMESPACE_URL, name))
        for name in ["", "правило::🎬", *map(str, range(60))]
    }
    assert evaluate(derived_uuid, expected) == expected


def test_ratio_rounds_half_up(spark):
    ratios = [
        half_up_ratio("201", "200", 2),
        half_up_ratio("100", "16", 1),
        half_up_ratio("1", "0", 1),
    ]
    assert tuple(spark.range(1).select(*ratios).first()) == (1.01, 6.3, None)


def test_tokenizes_text_into_terms(evaluate):
    expected = {
        "The Café's 2nd—ФИЛЬМ 🎬 a_b": ["café", "s", "2nd", "фильм", "b"],
        "": [],
        None: None,
    }
    assert evaluate(terms, expected) == expected


def test_stems_english_and_russian_words(evaluate):
    pairs = """
        caresses:caress ponies:poni caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
        motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss
        filing:file failing:fail happy:happi sky:sky relational:relat conditional:condit rational:ration
        digitizer:digit vietnamization:vietnam operator:oper decisiveness:decis hopefulness:hope formative:form
        electrical:electr goodness:good revival:reviv allowance:allow replacement:replac adoption:adopt
        effective:effect probate:probat rate:rate cease:ceas controlling:control roll:roll generalizations:gener
        oscillators:oscil enjoying:enjoi is:is 2024:2024
        фильм:фильм фильмы:фильм фильмами:фильм красивая:красив красивейший:красив книгой:книг ёлки:елк
        прочитавши:прочита смотрела:смотрел улыбались:улыба читающего:чита важность:важност
        возможность:возможн длинный:длин вечеров:вечер он:он"""
    expected = dict(pair.split(":") for pair in pairs.split())
    assert evaluate(stem, expected) == expected


def test_parses_rule_frequency_cap_days(evaluate):
    cases = {"30": 30, "2.9": 2, '"7"': 7, "1e1": 10, "1e30": 2**31 - 1}
    cases |= dict.fromkeys(
        ["0", "0.5", "-3", '"-3"', '"2.5"', '"soon"', "true", "null", "[7]"]
    )
    expected = {
        f'{{"per_rule_per_user_days": {text}}}': days for text, days in cases.items()
    }
    expected |= dict.fromkeys(["{}", "", "[30]", '{"per_user_per_day": 1}'])
    assert evaluate(cap_days, expected) == expected
