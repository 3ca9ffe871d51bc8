import datetime as dt

from pyspark.sql import functions as F

from pulsefold import schemas
from pulsefold.operators import validation as V
from tests.helpers import readings

RULES = [
    ("body_battery", "value", 0.0, 100.0, True, None, None),
    ("heart_rate", "restingHeartRate", 30.0, 120.0, True, None, None),
    ("stress", "avgStress", 0.0, 100.0, True, None, None),
    ("sleep", "sleepTimeSeconds", 0.0, 43200.0, True, None, None),
    ("steps", "steps", 0.0, 100000.0, True, None, None),
    ("fitness_age", "fitnessAge", 10.0, 100.0, False, None, None),
]
T0 = dt.datetime(2025, 6, 1)

CASES = [
    ("heart_rate", "heart_rate.restingHeartRate", '{"restingHeartRate":30}', None),
    ("heart_rate", "heart_rate.restingHeartRate", '{"restingHeartRate":29}', "Value 29 is below minimum 30"),
    ("heart_rate", "heart_rate.restingHeartRate", '{"restingHeartRate":null}', "Required value is missing"),
    ("heart_rate", "heart_rate.heartRate", '{"value":999}', None),
    ("stress", "stress.avgStressLevel", '{"avgStressLevel":101}', "Value 101 exceeds maximum 100"),
    ("sleep", "sleepScoreQualifier", '"GOOD"', "Invalid JSON format in value field"),
    ("steps", "steps.item_0", '{"steps":"many"}', None),
    ("fitness_age", "fitness_age.fitnessAge", '{"fitnessAge":null}', None),
    ("spo2", "spo2.value", '{"value":-5}', None),
]


def rules(spark):
    return spark.createDataFrame(RULES, schemas.VALIDATION_RULES)


def batch(spark):
    rows = [(1, T0 + dt.timedelta(minutes=i), t, m, v) for i, (t, m, v, _) in enumerate(CASES)]
    return readings(spark, rows)


def test_verdicts(spark):
    out = {int((r.timestamp - T0).total_seconds() // 60): r for r in V.validate_readings(batch(spark), rules(spark)).collect()}
    for i, (t, m, v, msg) in enumerate(CASES):
        assert out[i].error_message == msg, m
        assert out[i].is_valid == (msg is None)
    assert out[5].value == '"GOOD"'


def test_scores_and_missing(spark):
    res = V.validate_readings(batch(spark), rules(spark))
    stats = V.type_stats(res)
    s = V.quality_scores(stats, rules(spark)).collect()[0]
    assert round(s.validity_score, 1) == 55.6
    assert round(s.completeness_score, 1) == 83.3
    assert [r.data_type for r in V.missing_data_types(stats, rules(spark)).collect()] == ["body_battery"]
    recs = V.recommendations(stats, rules(spark), "2025-06-01", "2025-06-01").collect()
    assert recs[0].message.startswith("Overall data validity rate is 55.6%")
    assert recs[1].message == "Data completeness is 83.3%. Missing data types: body_battery"
    assert [r.seq for r in recs] == list(range(1, len(recs) + 1))


def test_valid_plus_invalid_is_total(spark):
    res = V.validate_readings(batch(spark), rules(spark))
    st = V.type_stats(res).agg(F.sum("total_records"), F.sum("valid_records"), F.sum("invalid_records")).collect()[0]
    assert st[0] == st[1] + st[2] == len(CASES)


def test_rule_matching(spark):
    out = {r.metric_name: r.rule_key for r in V.match_rules(batch(spark), rules(spark)).collect()}
    assert out["stress.avgStressLevel"] == "avgStress"
    assert out["steps.item_0"] == "steps"
    assert out["heart_rate.heartRate"] is None


def test_custom_check_reports_errors(spark):
    def check(value):
        if value == 29:
            raise ValueError("boom")
        return True, None

    rows = V.check_custom(batch(spark), rules(spark), check).collect()
    failed = [r.error_message for r in rows if not r.is_valid]
    assert len(rows) > len(failed) == sum('":29}' in (v or "") for _, _, v, _ in CASES)
    assert all(m.startswith("Custom validation error") and "boom" in m for m in failed)


def test_a_rule_can_carry_a_check_of_the_callers(spark):
    def long_enough(value):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise TypeError("not a number")
        return value >= 14400, "Too short"

    values = {"27000": None, "14399": "Too short", "-5": "Value -5 is below minimum 0", '"27000"': "Custom validation error: not a number", "true": "Custom validation error: not a number", "null": "Required value is missing", "50000": "Value 50000 exceeds maximum 43200"}
    rows = [(1, T0 + dt.timedelta(minutes=i), "sleep", "sleep.sleepTimeSeconds", f'{{"sleepTimeSeconds":{v}}}') for i, v in enumerate(values)]
    rows += [(1, T0, "steps", "steps.steps", '{"steps":5}'), (1, T0, "spo2", "spo2.value", '{"value":1}')]
    found = V.validate_readings(readings(spark, rows), rules(spark), {("sleep", "sleepTimeSeconds"): long_enough}).collect()
    assert len(found) == len(rows)
    assert {r.timestamp.minute: r.error_message for r in found if r.data_type == "sleep"} == dict(enumerate(values.values()))
    assert all(r.is_valid == (r.error_message is None) for r in found)


def test_many_rules_paths_and_types(spark):
    """Any number of rules works, and a type without rules is valid."""
    many = [("generic", f"key{i}", 0.0, float(i), True, None, None) for i in range(12_000)]
    many += [("deep", "x", 0.0, 5.0, True, ["int"], "a.it's.b"), ("deep", "late", None, None, False, None, None), ("text", "v", None, None, False, ["str", "float"], None)]
    rows = [
        (1, T0, "generic", "generic.key11999", '{"key11999": 12000}'), (2, T0, "generic", "generic.key7", '{"key7": 7}'), (3, T0, "generic", "generic.other", '{"other": -1}'),
        (4, T0, "deep", "deep.x", '{"a": {"it\'s": {"b": 6}}, "x": 1}'), (5, T0, "deep", "deep.x", '{"x": 1}'), (6, T0, "deep", "deep.x", '{"a": {"it\'s": {"b": "1"}}}'),
        (7, T0, "text", "text.v", '{"v": 3}'), (8, T0, "text", "text.v", '{"v": "3"}'), (9, T0, "free", "free.v", "no json"),
    ]
    found = {r.user_id: r.error_message for r in V.validate_readings(readings(spark, rows), spark.createDataFrame(many, schemas.VALIDATION_RULES)).collect()}
    assert found == {
        1: "Value 12000 exceeds maximum 11999", 2: None, 3: None, 4: "Value 6 exceeds maximum 5", 5: "Required value is missing",
        6: "Value has incorrect type: str", 7: "Value has incorrect type: int", 8: None, 9: None,
    }


def test_no_rules_and_no_readings(spark):
    none = rules(spark).limit(0)
    assert all(r.is_valid for r in V.validate_readings(batch(spark), none).collect())
    stats = V.type_stats(V.validate_readings(batch(spark).limit(0), rules(spark)))
    assert tuple(V.quality_scores(stats, rules(spark)).first()) == (0.0, 0.0)
    assert V.quality_scores(stats, none).first().completeness_score == 0.0
