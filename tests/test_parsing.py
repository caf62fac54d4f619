"""Test text normalization and raw line parsing. All malformed input is synthetic."""

import json
import re
import unicodedata
from collections import Counter
from random import Random

import regex
from pyspark.sql.functions import col

from tests.builders import row_multiset, make_df
from viewlens.functions import text
from viewlens.quality.viewing_log import schema_drift


def normalize_whitespace(value):
    return regex.sub(r"\p{White_Space}+", " ", value).strip(" ")


def test_text_normalization_matches_unicodedata(spark):
    rng = Random(3)
    alphabet = (
        "aEĐđộỰİΣςßﬁ한\U0001f3ac\u0301\u0323\u031b \t\n\x1f\x85\u00a0\u2003\u200b\u3000"
    )
    values = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(500)]
    expected = [(None, None, None)]
    for value in values:
        decomposed = unicodedata.normalize("NFD", value.lower())
        unaccented = "".join(
            c for c in decomposed if unicodedata.category(c) != "Mn"
        ).replace("đ", "d")
        normalized = unicodedata.normalize("NFC", value).lower()
        expected.append(
            (value, normalize_whitespace(normalized), normalize_whitespace(unaccented))
        )
    raw_col = col("typed")
    df = make_df(spark, "typed string", expected)
    assert row_multiset(
        df.select(raw_col, text.normalize_keyword(raw_col), text.plain_form(raw_col))
    ) == row_multiset(expected)


def make_viewing_lines_df(spark, lines, file_name="20220401.json"):
    return make_df(
        spark, "content_lines", [(n, file_name, line) for n, line in enumerate(lines)]
    )


def parse_with_stdlib(line):
    """Parse a line with the standard library and return (status, Contract, TotalDuration)."""

    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip(" "):
        return "blank", None, None
    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    source = record.get("_source")
    if not isinstance(source, dict):
        return "no_source", None, None
    duration = source.get("TotalDuration")
    contract = source.get("Contract")
    if duration is not None and (
        type(duration) is not int or not -(2**63) <= duration < 2**63
    ):
        return "bad_duration", None, None
    if contract is not None and not isinstance(contract, str):
        contract = json.dumps(contract, separators=(",", ":"), ensure_ascii=False)
    return "ok", contract, duration


def generate_corrupt_lines(num_lines):
    rng = Random(5)
    valid_line = '{"a":[1,{"b":null}],"_source":{"Contract":"c\\"1","x":true,"TotalDuration":120}}'
    tokens = re.findall(r'"(?:[^"\\]|\\.)*"|\w+|.', valid_line)
    for _ in range(num_lines):
        parts = list(rng.choice([valid_line, tokens]))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(parts) + 1)
            replacement = rng.choice([[], [rng.choice([*tokens, *"\"\\' -0"])]])
            parts[pos : pos + rng.randint(0, 1)] = replacement
        yield "".join(parts)


def test_schema_drift_distinguishes_json_types_and_keeps_last_duplicate_key(spark):
    literals_by_type = {
        "integer": ["-0", "1" + "0" * 60],
        "decimal": ["12.0", "1e2", "1E400"],
        "string": [
            '"12"',
            '"{}"',
            '"true"',
            '""',
            '"\\\\"',
            '"' + '\\"x' * 20_000 + '"',
        ],
        "object": ['{"n":1,"n":2}'],
        "array": ['["a"]'],
        "boolean": ["false"],
        "null": ["null"],
    }
    lines = [
        f'{{"_source": {{"f": "replaced", "\\u0066" : {value}}}}}'
        for literals in literals_by_type.values()
        for value in literals
    ]
    drift = schema_drift(
        make_viewing_lines_df(spark, [*lines, '{"_source":{}}', "broken"])
    )
    assert row_multiset(drift.select("field", "json_type", "share")) == row_multiset(
        [
            ("f", json_type, len(literals) / (len(lines) + 1))
            for json_type, literals in literals_by_type.items()
        ]
    )


def test_schema_drift_matches_strict_json_parser_on_corrupt_lines(spark):
    json_types = {str: "string", int: "integer", float: "decimal", bool: "boolean"}
    json_types |= {dict: "object", list: "array", type(None): "null"}
    lines = ['{"_source":{"a12" \t:"34", ":56":10.05, "b\\":78":"\\u1234", "":-900}}']
    lines += [
        '{"_source":{"a":"\t"}}',
        '{"_source":{"a":012}}',
        '{"_source":{"a":"\\u12"}}',
    ]
    lines += ['{"_source":{"a":"' + '\\"' * 50_000, *generate_corrupt_lines(4_000)]
    expected = Counter(
        (field, json_types[type(value)])
        for line in lines
        if parse_with_stdlib(line)[0] in ("ok", "bad_duration")
        for field, value in json.loads(line)["_source"].items()
    )
    drift = schema_drift(make_viewing_lines_df(spark, lines)).collect()
    assert {(row.field, row.json_type): row.line_count for row in drift} == expected
