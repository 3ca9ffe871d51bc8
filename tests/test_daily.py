import pytest

from pulsefold.operators import daily as D
from pulsefold.operators import readings as R
from pulsefold.operators import shred as S
from tests.helpers import payloads


def daily_of(spark, rows, intraday="first"):
    shredded = S.shred_payloads(payloads(spark, rows)).select(
        "user_id", "timestamp", "data_type", "metric_name", "value", "raw_data", "fetched_at"
    ).withColumnRenamed("fetched_at", "created_at")
    cur = R.current_readings(shredded)
    if intraday == "first":
        d = D.daily_metrics_from_rows(R.first_reading_per_day(cur), [], "last_ts")
    else:
        from pyspark.sql import functions as F
        d = D.daily_metrics_from_rows(cur.withColumn("date", F.to_date("timestamp")), [], "timestamp")
    out = d.collect()
    assert len(out) == 1
    return out[0]


HR = ('heart_rate', '{"restingHeartRate":58,"maxHeartRate":150,'
      '"heartRateValues":[[1748736060000,70],[1748736180000,90],[1748736300000,null]]}')


def test_heart_rate_first_sample_and_all_samples(spark):
    first = daily_of(spark, [HR])
    assert first.resting_hr == 58 and first.avg_hr == 70
    assert daily_of(spark, [HR], "all").avg_hr == 80


@pytest.mark.parametrize("text,steps", [
    ('[{"steps":100},{"steps":0},{"steps":250}]', 350),
    ("[" + ",".join(['{"steps":0}'] * 96) + "]", 96),
    ("[" + ",".join(['{"steps":10}'] * 251) + "]", 251),
])
def test_steps(spark, text, steps):
    assert daily_of(spark, [("steps", text)]).steps == steps


def test_sleep_hours(spark):
    d = daily_of(spark, [("sleep", '{"dailySleepDTO":{"sleepTimeSeconds":27000,"deepSleepSeconds":5400,'
                                   '"napTimeSeconds":null},"hrvStatus":"BALANCED"}')])
    assert d.sleep_duration == 7.5 and d.deep_sleep == 1.5
    assert daily_of(spark, [("sleep", '{"sleepTimeSeconds":28800}')]).sleep_duration == 8


def test_hrv_preference(spark):
    d = daily_of(spark, [("hrv", '{"hrvSummary":{"weeklyAvg":46,"lastNightAvg":38},'
                                 '"hrvReadings":[{"hrvValue":40},{"hrvValue":44}]}')])
    assert d.avg_hrv == 38 and d.hrv_readings_avg == 42 and d.hrv_weekly_avg == 46


def test_stress_pools_summary_and_first_sample(spark):
    d = daily_of(spark, [("stress", '{"avgStressLevel":30,"stressValuesArray":[[1748736060000,-1],[1748736240000,50]]}')])
    assert d.avg_stress == 14.5


def test_body_battery_ignores_zero_and_spo2_bare(spark):
    assert daily_of(spark, [("body_battery", '[{"bodyBatteryValue":60},{"bodyBatteryValue":0}]')]).avg_body_battery == 60
    assert daily_of(spark, [("spo2", "97")]).avg_spo2 == 97


def test_non_numeric_value_drops_row_without_fall_through(spark):
    d = daily_of(spark, [("heart_rate", '{"avgHeartRate":"fast","heartRateValues":[80]}')])
    assert d.avg_hr is None


def test_resting_hr_type_overrides_summary(spark):
    d = daily_of(spark, [HR, ("resting_hr", '{"value":52}')])
    assert d.resting_hr == 52


def test_floors_give_no_daily_row(spark):
    shredded = S.shred_payloads(payloads(spark, [("floors", '{"floorValuesArray":[[5,7]]}')]))
    rows = shredded.select("user_id", "timestamp", "data_type", "metric_name", "value",
                           shredded.fetched_at.alias("last_ts")).withColumn("date", shredded.timestamp.cast("date"))
    assert D.daily_metrics_from_rows(rows, [], "last_ts").count() == 0
