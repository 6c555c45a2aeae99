"""Shared groups of related column names."""

RECORD_KEY_COLS = ("source", "rec_no")
RECORD_COLS = (*RECORD_KEY_COLS, "sat_id")

# All input columns required by the orbit propagators.
ELEMENT_COLS = (
    "epoch",
    "inclination_deg",
    "raan_deg",
    "eccentricity",
    "arg_perigee_deg",
    "mean_anomaly_deg",
    "mean_motion_rev_day",
    "bstar",
)

POSITION_COLS = ("x_km", "y_km", "z_km")
VELOCITY_COLS = ("vx_kms", "vy_kms", "vz_kms")
STATE_COLS = (*POSITION_COLS, *VELOCITY_COLS)
SUBPOINT_COLS = ("lat_deg", "lon_deg", "alt_km")
HIT_COLS = ("ts", *STATE_COLS, *SUBPOINT_COLS)

BBOX_COLS = ("min_lat", "max_lat", "min_lon", "max_lon")
