"""Tests for physical plan properties that job performance depends on at scale."""

import re

import pytest

from skypass.operators.ephemeris import trajectory
from skypass.operators.overflights import flag_samples
from skypass.plans import standard
from skypass.plans.encounters import find_close_pairs
from skypass.plans.ephemerides import element_set_epoch_states, sample_accounting
from skypass.plans.places import points_in_box
from skypass.plans.traffic import region_passes, region_top_visitors
from skypass.session import session_settings


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield get_plan


def flagged_forecast(spark, data_dir):
    orbits = standard.load_catalog_orbits(spark, data_dir)
    boxes = standard.load_watch_boxes(spark, data_dir)
    return flag_samples(orbits, standard.FORECAST, boxes)


@pytest.mark.parametrize("job", [region_passes, flagged_forecast])
def test_plan_shuffles_only_orbits_and_has_no_python_udfs(spark, odd_dir, explain, job):
    plan = explain(job(spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("[tick#") < plan.index("Exchange hashpartitioning")
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("job", [flagged_forecast])
def test_regions_above_size_threshold_are_not_broadcast(
    unfriendly_session, odd_dir, explain, monkeypatch, job
):
    monkeypatch.setattr("skypass.operators.joins._FACTS_PER_TILE", 100)
    plan = explain(job(unfriendly_session, odd_dir))
    assert "Broadcast" not in plan and "_tile" in plan


@pytest.mark.parametrize("job", [sample_accounting, region_passes])
def test_count_only_jobs_do_not_compute_velocity(spark, odd_dir, explain, job):
    assert not re.search("_kms|v_along", explain(job(spark, odd_dir)))


def test_close_pair_search_reuses_propagation_for_both_sides(spark, odd_dir, explain):
    positions = trajectory(
        standard.load_object_orbits(spark, odd_dir), standard.DAY_PLAN, ["object_id"]
    )
    pairs = find_close_pairs(
        standard.load_object_orbits(spark, odd_dir).where("object_id < 20"),
        standard.DAY_PLAN,
        10,
    )
    assert explain(pairs).count("SIN(") == explain(positions).count("SIN(")


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, explain):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(region_top_visitors(spark, odd_dir))
    )
