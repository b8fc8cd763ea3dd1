"""Unit tests for column expressions. The malformed JSON is synthetic test data."""

import json
import re
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from studyclock.functions import findings, labels, patients, rules, text, times
from studyclock.functions.json_text import json_id
from studyclock.session import create_local_df
from studyclock.settings import DEFAULTS, Settings
from tests import rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on typed inputs and maps each to its result."""

    def run(expression, inputs, *types):
        types = types or ("string",)
        schema = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types))
        input_df = create_local_df(
            spark, [i if len(types) > 1 else (i,) for i in inputs], schema
        )
        results = input_df.select(expression(*map(F.col, input_df.columns))).collect()
        return {value: result for value, (result,) in zip(inputs, results, strict=True)}

    return run


def test_study_name_is_extracted_even_from_malformed_json(evaluate):
    expected = {
        rows.rules_json("CT Brain"): "CT Brain",
        rows.rules_json("CT Brain", "XRAY Chest-PA_é"): "CT Brain XRAY Chest PA é",
        rows.rules_json("Knee ]left[", ["Hip"]): "Knee left Hip",
        '"{"list":["CT PNS"]}"': "CT PNS",
        '{"list": ["CT PNS"], "mod_st': "CT PNS",
        '{"list":"CT, plain","x":1}': "CT plain",
        '{"list":null}': "null",
        '{"a":{"list":["inner"]},"list":["outer"]}': "inner",
        '{"list":' + 500 * "[" + '"MRI Spine]"' + 500 * "]" + ',"a":[1]}': "MRI Spine",
        '{"list":{"a":{"b":"}"}},"c":1}': "a b",
        '{"list":[["CT Brain"]': "",
        '{"list":[["CT Brain]]': "",
        '{"list":["CT Bra': "",
        '{"list" :["CT Brain"]}': "",
        None: "",
    }
    assert evaluate(rules.study_name, expected) == expected


def test_large_json_is_parsed_without_truncation(evaluate):
    order = json.dumps(
        {"history": "x" * 500_000, "list": ["CT"] * 50_000}, separators=(",", ":")
    )
    assert evaluate(rules.study_name, [order])[order] == " ".join(["CT"] * 50_000)
    assert (
        evaluate(lambda r: rules.exam_count(rules.parse_order(r)), [order])[order]
        == 50_000
    )


def test_exam_count_requires_valid_json_object(evaluate):
    expected = {
        rows.rules_json("a", "b"): 2,
        rows.rules_json(1, None, []): 3,
        ' {"list":["a"]} ': 1,
        '{"list":["MRI Spine",{"a":1,"a":2}]}': 2,
        '{"list":["a"]},{"end_of_studyclock_document":true}]} x': 0,
        '{"list":"a"}': 0,
        '{"list":["a"]},{"list":["b"]}': 0,
        '{"list":["a"]} x': 0,
        '{"list":["a"],}': 0,
        "{'list':['a']}": 0,
        '[{"list":["a"]}]': 0,
        None: 0,
    }
    assert (
        evaluate(lambda r: rules.exam_count(rules.parse_order(r)), expected) == expected
    )


def _corrupt_document(document: str, count: int) -> list[str]:
    rng, variants = Random(3), set()
    while len(variants) < count:
        start = rng.randrange(len(document) + 1)
        replacement = rng.choice(["", "", *'"[]{},: 0-\n', "null", "NaN", "é"])
        variants.add(
            document[:start]
            + replacement
            + document[start + rng.choice([0, 1, 1, 5, 999]) :]
        )
    return sorted(variants)


def _get_at_path(document: str, *path: str):
    try:
        value = json.loads(document, parse_constant=int)
    except ValueError:
        return None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def test_order_parsing_matches_strict_parser_on_fuzzed_json(evaluate):
    documents = _corrupt_document(
        '{"mod_study":43,"list":["CT a",7,["b"],"c"],"note":{"k":[1.5,true]}}', 1_500
    )
    documents += _corrupt_document('{"a":{"list":["x"]},"list":["b,]c",0]}', 500)

    def parse_order_fields(column):
        order = rules.parse_order(column)
        has_multiple = rules.has_multiple_exams(column)
        return F.struct(order.isNotNull(), rules.exam_names(order), has_multiple)

    for document, (is_object, names, has_multiple) in evaluate(
        parse_order_fields, documents
    ).items():
        exams = _get_at_path(document, "list")
        assert is_object == isinstance(_get_at_path(document), dict), document
        assert has_multiple == (isinstance(exams, list) and len(exams) >= 2), document
        if isinstance(exams, list):
            assert names == [
                name if isinstance(name, str) else None for name in exams
            ], document
        else:
            assert names is None, document


def test_findings_parsing_matches_strict_parser_on_fuzzed_json(evaluate):
    valid_json = (
        '{"m":[1],"findings":{"case_type":{"classification":"A\\u00e9"},"o":[]}}'
    )
    documents = _corrupt_document(valid_json, 1_500)
    documents += map(rows.findings_json, ["", " ", 3, True, None, ["A"], {"a": "A"}])
    actual = evaluate(
        lambda f: findings.model_label(findings.parse_classification(f)), documents
    )
    for document, label in actual.items():
        value = _get_at_path(document, "findings", "case_type", "classification")
        assert label == (value if value and isinstance(value, str) else None), document


def test_json_id_accepts_only_integers_and_digit_strings(evaluate):
    expected = {
        "43": 43,
        "-4": -4,
        '"043"': 43,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    expected |= dict.fromkeys(
        ["43.0", "4e1", '"-4"', '" 4"', '"４"', '""', "true", "null", "[4]"]
    )

    def parse_catalogue_id(value):
        return json_id(
            rules.parse_order(F.format_string('{"mod_study":%s}', value))["mod_study"]
        )

    assert evaluate(parse_catalogue_id, expected) == expected


def test_contrast_xray_is_detected_by_code_directly_after_first_mod_study_key(evaluate):
    expected = {
        ("XRAY", rows.rules_json(code=43)): "XRAY Special",
        ("XRAY", '{"mod_study":"43x'): "XRAY Special",
        ("XRAY", '{"mod_study":43.7}'): "XRAY Special",
        ("XRAY", '{"mod_study": 43}'): "XRAY",
        ("XRAY", '{"mod_study":430}'): "XRAY",
        ("XRAY", '{"mod_study":null,"mod_study":43}'): "XRAY",
        ("XRAY", None): "XRAY",
        ("XRAY ", rows.rules_json(code=43)): "XRAY ",
        (None, rows.rules_json(code=43)): None,
    }
    assert evaluate(rules.modality, expected, "string", "string") == expected


def test_strict_eligibility_is_subset_of_loose_eligibility(evaluate):
    expected = {
        ("CT Brain", 1): (True, True),
        ("CT Brain", 0): (True, True),
        ("MRI Spine Lumbar", 1): (True, True),
        ("xray RADIOGRAPH spine", 1): (True, True),
        ("CT Brain", 2): (False, True),
        ("CT Brain Plain", 1): (False, True),
        ("mri spine", 1): (False, False),
        ("ct brain", 1): (False, False),
    }

    def eligibility_flags(name, count):
        return F.struct(
            labels.is_strictly_eligible(name, count >= 2),
            labels.is_loosely_eligible(name),
        )

    assert evaluate(eligibility_flags, expected, "string", "int") == expected


def test_tat_breach_uses_lowest_limit_of_matching_modality_codes(evaluate):
    expected = {
        ("XRAY", 60): False,
        ("XRAY", 61): True,
        ("XRAY Special", 61): True,
        ("MRI,CT", 181): True,
        ("SPECT", 181): True,
        ("MRI", 240): False,
        ("NM", 1441): True,
        ("ct", 9999): False,
        ("CT", None): False,
        (None, 9999): False,
    }
    actual = evaluate(
        lambda m, t: labels.breaches_tat_limit(m, t, DEFAULTS),
        expected,
        "string",
        "bigint",
    )
    assert actual == expected


def test_tat_limits_automated_readers_and_links_are_configurable(evaluate):
    settings = Settings(
        tat_limits=(("US", 5),), automated_readers=(9,), link_base="case/"
    )

    def build_labels(number):
        return F.struct(
            labels.breaches_tat_limit(F.lit("US"), number, settings),
            labels.is_automated(number, settings),
            labels.study_link(number, settings),
        )

    expected = {
        9: (True, True, "case/9"),
        5: (False, False, "case/5"),
        None: (False, False, None),
    }
    assert evaluate(build_labels, expected, "bigint") == expected


def test_patient_type_ignores_age_units_but_age_in_years_converts_them(evaluate):
    expected = {
        "14Y": ("Pediatric", 14),
        "015 years": ("Elder", 15),
        "18M": ("Elder", 1.5),
        "3Y 6M": ("Elder", 3.5),
        "73d": ("Elder", 0.2),
        "2147483647": ("Elder", None),
        "2147483648": ("Pediatric", None),
        "４２Y": ("Pediatric", None),
        "45Y\n": ("Elder", None),
        "": ("Pediatric", None),
        None: ("Elder", None),
    }

    def parse_age_fields(age):
        return F.struct(patients.patient_type(age), patients.age_in_years(age))

    assert evaluate(parse_age_fields, expected) == expected


def test_patient_key_combines_site_and_normalized_patient_id(evaluate):
    expected = {(1, " ab1 "): "1:AB1", (2, "AB1"): "2:AB1", (1, "00"): "1:00"}
    expected |= dict.fromkeys(
        [(1, " na"), (1, "0"), (1, " "), (1, None), (None, "AB1")]
    )
    assert evaluate(patients.patient_key, expected, "bigint", "string") == expected


def test_only_non_alphanumeric_ascii_characters_separate_words(evaluate):
    texts = [f"A{chr(code)}b" for code in [*range(256), 0x2003, 0x1F9B4]]
    expected = {t: re.sub(r"[\x00-/:-@\[-`{-\x7f]", " ", t) for t in texts}
    assert evaluate(text.words, texts) == expected
    assert evaluate(text.normalize_text, [" CT--CRÂNE. "]) == {
        " CT--CRÂNE. ": "ct crÂne"
    }
    assert evaluate(text.last_word, ["CT Brain", ""]) == {"CT Brain": "Brain", "": ""}


def test_contains_ignore_case_matches_literal_substring(evaluate):
    expected = {"The ÉLAN (a.b%) group": True, "élan (axb%)": False, None: None}
    assert (
        evaluate(lambda n: text.contains_ignore_case(n, "élan (a.b%)"), expected)
        == expected
    )


def test_hours_and_shifts_use_wall_clock_time(evaluate):
    day, night = labels.DAY_SHIFT, labels.NIGHT_SHIFT
    expected = {
        datetime(2024, 3, 10, 2, 30): (
            "2024-03-10 02:00:00",
            datetime(2024, 3, 10, 2),
            night,
        ),
        datetime(2024, 1, 2, 7, 59, 59): (
            "2024-01-02 07:00:00",
            datetime(2024, 1, 2, 7),
            night,
        ),
        datetime(2024, 1, 2, 8): ("2024-01-02 08:00:00", datetime(2024, 1, 2, 8), day),
        datetime(1969, 1, 2, 19, 59): (
            "1969-01-02 19:00:00",
            datetime(1969, 1, 2, 19),
            day,
        ),
        datetime(2024, 1, 2, 20): (
            "2024-01-02 20:00:00",
            datetime(2024, 1, 2, 20),
            night,
        ),
        None: (None, None, night),
    }

    def build_time_fields(ts):
        return F.struct(times.date_hour(ts), times.hour_start(ts), labels.timeframe(ts))

    assert evaluate(build_time_fields, expected, "timestamp_ntz") == expected


def test_whole_minutes_between_floors_the_result(evaluate):
    start = datetime(2024, 3, 10, 1, 30)
    expected = {
        start + timedelta(seconds=s): m for s, m in {7_259: 120, 0: 0, -1: -1}.items()
    }

    def elapsed_minutes(end):
        return times.whole_minutes_between(times.timestamp_ntz_literal(start), end)

    assert evaluate(elapsed_minutes, expected, "timestamp_ntz") == expected


def test_settings_compute_month_boundaries_and_cutoff():
    settings = DEFAULTS.on(date(2024, 3, 31))
    assert (
        settings.a_month_earlier().as_of
        == settings.previous_month_end
        == date(2024, 2, 29)
    )
    assert settings.cut == datetime(2024, 4, 1)
    assert DEFAULTS.on(date(2023, 12, 5)).month_end == date(2023, 12, 31)
