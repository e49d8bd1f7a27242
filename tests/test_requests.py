"""Tests for request parsing, validation and model input rows. The malformed bodies are synthetic."""

import json
from decimal import Decimal, InvalidOperation

from tests.support import table, collect_sorted_tuples
from venuecast.plans import serving as plans
from venuecast.sources.tables import load

VALID_BODY = '{"id_persona": 41.9, "ciudad": "Al\\u00e1 ", "hora": 14.0}'
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "7",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY.replace('"', "'"),
        f" \n{VALID_BODY}\t",
    ),
    *(VALID_BODY + suffix for suffix in (" x", "}", "]", ",1", ",1]", VALID_BODY)),
    *(
        VALID_BODY.replace("41.9", value)
        for value in (
            "null",
            "true",
            "[1]",
            '"41"',
            '"x"',
            "-0.5",
            "4e1",
            "1e19",
            "041",
            "NaN",
        )
    ),
    *(
        VALID_BODY.replace("41.9", value)
        for value in (
            "9223372036854775807",
            "9223372036854775808",
            "9007199254740993.5",
        )
    ),
    *(
        VALID_BODY.replace('"Al\\u00e1 "', value)
        for value in ('""', "17", "null", '{"a": 1}', '"\\x"', '"a\tb"', '"null"')
    ),
    *(
        VALID_BODY.replace("14.0", value)
        for value in ("24", "-1", "13.5", '"7"', "1e1", "false", "14,", "99999999999")
    ),
    *(
        VALID_BODY.replace("}", f', "k": {value}}}')
        for value in ("null", "0", "21", "20", '"3"', "2.5", "[]")
    ),
    VALID_BODY.replace("}", ', "K": 99, "extra": {"k": 99}}'),
    VALID_BODY.replace("hora", "HORA"),
]


def reference_parse(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_decimal(value):
        try:
            return Decimal(value) if isinstance(value, (str, Decimal)) else None
        except InvalidOperation:
            return None

    try:
        fields = json.loads(
            body or "",
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None, None, "malformed"
    member_id, hour, k = (
        parse_decimal(fields.get(name, default))
        for name, default in (("id_persona", None), ("hora", None), ("k", "5"))
    )
    checks = {
        "id_persona": member_id is not None and -(2**63) <= int(member_id) < 2**63,
        "ciudad": isinstance(fields.get("ciudad"), str),
        "hora": hour in range(24),
        "k": k in range(1, 21),
    }
    invalid_field = next(
        (name for name, is_valid in checks.items() if not is_valid), None
    )
    return (
        (None, None, None, None, invalid_field)
        if invalid_field
        else (int(member_id), fields["ciudad"], int(hour), int(k), None)
    )


def test_request_body_parsing_matches_python_reference(spark, small):
    expected = [
        (row.body_id, *reference_parse(row.body))
        for row in load(spark, small, "request_bodies").collect()
    ]
    assert collect_sorted_tuples(plans.parse_request_bodies(spark, small)) == sorted(
        expected
    )
