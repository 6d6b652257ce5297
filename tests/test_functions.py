"""Tests for column expressions."""

import json
import random
from datetime import date

import pytest

from reelmart.functions import dates, replies, rules, text


def evaluate_expression(spark, expression, values, column="value"):
    df = spark.createDataFrame([(value,) for value in values], f"{column} string")
    return dict(df.select(column, expression).collect())


def assert_expression_results(spark, expression, expected, column="value"):
    assert evaluate_expression(spark, expression, expected, column) == expected


def test_lists_split_only_on_comma_and_space(spark):
    expected = {
        "A, B, A": ["A", "B", "A"],
        "A,": ["A,"],
        ", B": ["", "B"],
        "": [""],
        None: [None],
    }
    assert_expression_results(spark, text.split_list("value"), expected)


def test_extracts_first_and_last_names(spark):
    assert_expression_results(
        spark,
        text.first_name("value"),
        {"Cy de la Cruz": "Cy", "Mono": "Mono", " Al B": ""},
    )
    assert_expression_results(
        spark,
        text.last_name("value"),
        {"Cy de la Cruz": "delaCruz", "Mono": "", " Al B": "AlB"},
    )
    assert_expression_results(
        spark, text.last_name("value", " "), {"Cy de la Cruz": "de la Cruz", None: None}
    )


def test_transliteration_changes_only_latin_letters(spark):
    expected = {
        "Zoë Núñez": "Zoe Nunez",
        "Zoe\N{COMBINING DIAERESIS}": "Zoe",
        "Łø ß Đễ Æœ Þı ǅ": "Lo ss De AEoe Thi Dz",
        "Kɔfi Ɛsi Mǝmmǝd": "Kofi Esi Memmed",
        "Майя Ёлкина": "Майя Ёлкина",
        "Ελένη ガブ हिंदी 한글": "Ελένη ガブ हिंदी 한글",
        "O'Hara–2×² 🎬": "O'Hara–2×² 🎬",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.transliterate_latin("value"), expected)


def test_name_key_ignores_case_accents_and_spacing(spark):
    assert_expression_results(
        spark,
        text.name_key("value"),
        {" ZOË   Weiß ": "zoe weiss", "ЯНА": "яна", "  ": None},
    )


def test_date_parsing_is_strict(spark):
    expected_date = date(2021, 3, 5)
    valid = ["March 5, 2021", "  march 05, 2021 ", "MARCH 5, 2021", "2021-03-05"]
    invalid = [
        "February 29, 2021",
        "Mar 5, 2021",
        "March 5,2021",
        "2021-03-05 x",
        "0000-03-05",
        "",
    ]
    assert_expression_results(
        spark,
        dates.parse_date("value"),
        dict.fromkeys(valid, expected_date) | dict.fromkeys(invalid),
    )


def test_duration_with_trailing_newline_is_invalid(spark):
    expected = {
        "90": True,
        "2 Seasons": True,
        "90 min\n": False,
        "1 season": False,
        None: None,
    }
    assert_expression_results(
        spark, rules.valid_duration(), expected, column="duration"
    )


def test_request_url_encodes_special_characters_except_plus(spark):
    url = replies.request_url(
        replies.lookup_key("value"), "https://names.example/{}?v=1"
    )
    assert_expression_results(
        spark,
        url,
        {"Zoë O'Я & ~*": "https://names.example/Zoe+O%27%D0%AF+%26+%7E*?v=1"},
    )
    with pytest.raises(ValueError, match="template"):
        replies.request_url("value", "https://names.example/")


def parse_gender_strict(body):
    try:
        gender = json.loads(body, parse_constant=int)["data"]["FGNL"]["gender"]
    except (ValueError, KeyError, TypeError):
        return None
    return gender if isinstance(gender, str) else None


def test_parse_gender_matches_strict_json_parser(spark):
    # Fuzz synthetic responses by truncating them and by inserting or deleting characters.
    valid_body = '{"id":[1,{"a":null}],"data":{"FGNL":{"gender":"f\\u00e9 m","score":0.5}},"ok":true}'
    rng = random.Random(7)
    bodies = {
        valid_body,
        valid_body * 2,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace("true", "NaN"),
    }
    bodies |= {
        valid_body.replace('"f\\u00e9 m"', value)
        for value in ("1", "true", "null", "{}", '["f"]')
    }
    bodies |= {
        valid_body + suffix for suffix in ('],"seal":"0"}junk', '],"seal":true}', "]}")
    }
    for i in range(len(valid_body) + 1):
        bodies |= {valid_body[:i], valid_body[:i] + valid_body[i + 1 :]}
        bodies |= {
            valid_body[:i] + char + valid_body[i:]
            for char in rng.sample("{}[]\",:'\\ \nx0", 8)
        }
    assert_expression_results(
        spark,
        replies.parse_gender("value"),
        {body: parse_gender_strict(body) for body in bodies},
    )
