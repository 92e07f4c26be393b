import pytest

from questlog.operators.replies import parse_reply, reply_parse, retry_annotation_diff

# Made-up model replies covering the shapes a hosted model produces.
FENCED = '```json\n{"is_game_event": true, "roll": 12}\n```'


@pytest.mark.parametrize(
    "reply,error,kept",
    [
        ('{"is_game_event": true}', None, True),
        (FENCED, None, True),
        ('Ecco: {"is_game_event": true} spero vada bene', None, True),
        ("{}", None, True),
        ('{"is_game_event": false}', None, False),
        ('{"is_game_event": null}', None, False),
        ('{"is_game_event": 0}', None, False),
        ('{"is_game_event": ""}', None, False),
        ('{"is_game_event": []}', None, False),
        ('{"is_game_event": {}}', None, False),
        ('{"is_game_event": "false"}', None, True),
        ('[{"is_game_event": false}]', None, False),
        ("", "parse_failed", None),
        ("solo testo", "parse_failed", None),
        ('{"is_game_event": tru', "parse_failed", None),
        ("{'is_game_event': true}", "parse_failed", None),
        ("} x {", "parse_failed", None),
        ('{"a": 1} {"b": 2}', "parse_failed", None),
        ("42", "parse_failed", None),
        ("null", "parse_failed", None),
        ("[]", "parse_failed", None),
        (None, "call_failed", None),
    ],
)
def test_verdicts(reply, error, kept):
    parsed = parse_reply(reply)
    assert parsed["error"] == error
    assert parsed["kept"] == kept


def test_defaults_only_for_missing_keys():
    parsed = parse_reply('{"character": null, "party_risk": null}')
    assert parsed["character"] is None and parsed["party_risk"] is None
    assert parsed["action"] == "" and parsed["dm_hint"] == "" and parsed["roll_type"] == "other"
    empty = parse_reply("{}")
    assert empty["party_risk"] == "unknown" and empty["roll"] is None


def test_values_pass_through_and_roll_is_typed():
    parsed = parse_reply('{"party_risk": "extreme", "extra": 1, "character": {"b": 1, "a": [1, "è"]}}')
    assert parsed["party_risk"] == "extreme"
    assert parsed["character"] == '{"b":1,"a":[1,"è"]}'
    assert "extra" not in parsed
    assert [parse_reply(f'{{"roll": {r}}}')["roll"] for r in ['"17"', '"2d8"', "17.5", "17", "true", '"-3"', "3000000000"]] == [
        17, None, None, 17, None, -3, None
    ]


def test_last_duplicate_key_wins():
    assert parse_reply('{"party_risk": "low", "party_risk": "high"}')["party_risk"] == "high"


def test_reply_parse_over_a_table(spark):
    rows = [
        (1, None, '{"is_game_event": true, "roll": "17"}'),
        (1, None, '{"is_game_event": true, "roll": "17"}'),
        (2, "timeout", None),
        (3, None, "niente json"),
    ]
    calls = spark.createDataFrame(rows, "call_id long, error string, reply string")
    out = {r.call_id: r for r in reply_parse(calls).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].p_roll == 17 and out[1].p_kept is True
    assert out[2].p_error == "call_failed"
    assert out[3].p_error == "parse_failed"


def test_repeated_calls_are_compared_without_copies_of_each_row(spark):
    # Made-up parsed answers: three calls that differ in all respects, two that agree, and a single one.
    rows = [
        ("t", 0, 1, True, "low", None), ("t", 0, 1, False, None, None), ("t", 0, 1, None, None, "parse_failed"),
        ("t", 0, 2, None, None, "call_failed"), ("t", 0, 2, None, None, "call_failed"), ("t", 0, 3, True, "high", None),
    ]
    schema = "topic string, partition int, offset long, p_kept boolean, p_party_risk string, p_error string"
    found = retry_annotation_diff(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 3, 3, 2, 2, False), (0, 2, 2, 1, 1, 1, True)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
