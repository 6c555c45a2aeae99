"""Tests that orbit fits materialize derivatives only for skewed objects and do not depend on how fixes are partitioned."""

import numpy as np

from skypass.operators.joins import MAX_BROADCAST_ROWS_KEY
from skypass.operators.versions import get_current_versions
from skypass.plans import orbit_fitting
from skypass.session import session_settings
from skypass.sources import scratch
from tests.builders import (
    at,
    element_lines,
    element_set,
    reference_states,
    position_fix,
    make_table_df,
)
from tests.spies import record_calls


def test_materializes_derivatives_only_for_skewed_objects(spark, monkeypatch):
    states = reference_states(
        [element_lines()], [at(minutes=17 * k) for k in range(40)]
    )
    fixes = [
        position_fix(
            100 * object_id + s.Index,
            object_id,
            s.ts.to_pydatetime(),
            (s.x_km, s.y_km, s.z_km),
            frame="teme",
        )
        for object_id, n_fixes in enumerate((20, 40))
        for s in states[:n_fixes].itertuples()
    ]
    element_sets = [element_set(k, k, element_lines(anomaly=40.1)) for k in range(2)]
    input_dfs = get_current_versions(
        make_table_df(spark, "element_sets", element_sets)
    ), make_table_df(spark, "position_fixes", fixes)
    store_calls = record_calls(monkeypatch, scratch, "store")

    def run_fit():
        fitted = (
            orbit_fitting.fit_orbits(*input_dfs, max_steps=1)
            .orderBy("object_id")
            .toPandas()
        )
        assert list(fitted.status) == ["corrected"] * 2
        return fitted.select_dtypes("float"), any(
            "dx0" in df.columns for _, df in store_calls
        )

    unsplit_fit, stores_derivatives = run_fit()
    assert not stores_derivatives
    monkeypatch.setattr(orbit_fitting, "_MOST_FIXES_IN_A_TASK", 30)
    with session_settings(spark, {MAX_BROADCAST_ROWS_KEY: "0"}):
        split_fit, stores_derivatives = run_fit()
    assert stores_derivatives and np.allclose(
        split_fit, unsplit_fit, rtol=1e-6, atol=1e-6
    )
