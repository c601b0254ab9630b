"""Defaults of the radiation study: period, box, rosters, cutoffs, kernel and scales.

Every operator takes these as keyword parameters; the values here are only the defaults.
Times are wall-clock values without a time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class Box:
    """An inclusive planar box in degrees."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


# Study period, both ends included.
STUDY_START = datetime(2020, 4, 6, 0, 0, 0)
STUDY_END = datetime(2020, 4, 10, 23, 59, 59)
# Clock hours of the study period.
STUDY_HOURS = 120

# Valid area: the extent of the city's landmarks padded by 0.05 degrees.
BOX = Box(lon_min=-120.0094, lon_max=-119.6948, lat_min=-0.00853, lat_max=0.23299)
LANDMARK_PAD = 0.05

# Valid mobile unit ids, inclusive.
MOBILE_ID_MIN = 1
MOBILE_ID_MAX = 50000

# Fixed counters shown in the static timelines, drift and bands.
STATIC_ROSTER = (1, 4, 6, 9, 11, 12, 13, 14, 15)

# Baselines: strict cutoffs, and the constant used when a mobile baseline is unusable.
MOBILE_CUTOFF = datetime(2020, 4, 6, 6, 0, 0)
MOBILE_FALLBACK = 25.86
STATIC_CUTOFF = datetime(2020, 4, 8, 0, 0, 0)

# Night intervals, half-open [start, end), numbered 1 to 6 in time order.
NIGHTS = (
    (datetime(2020, 4, 6, 0, 0, 0), datetime(2020, 4, 6, 6, 0, 0)),
    (datetime(2020, 4, 6, 18, 0, 0), datetime(2020, 4, 7, 6, 0, 0)),
    (datetime(2020, 4, 7, 18, 0, 0), datetime(2020, 4, 8, 6, 0, 0)),
    (datetime(2020, 4, 8, 18, 0, 0), datetime(2020, 4, 9, 6, 0, 0)),
    (datetime(2020, 4, 9, 18, 0, 0), datetime(2020, 4, 10, 6, 0, 0)),
    (datetime(2020, 4, 10, 18, 0, 0), datetime(2020, 4, 10, 23, 59, 59)),
)

# Thinning bins.
MOBILE_TIMELINE_BIN = timedelta(seconds=30)
MOBILE_DRIFT_BIN = timedelta(minutes=1)
STATIC_TIMELINE_BIN = timedelta(minutes=1)
FIELD_BIN = timedelta(minutes=10)
BAND_BIN = timedelta(hours=1)
BAND_Z = 1.96

# Spike handling.
DESPIKE_CAP = 100.0
HOTSPOT_THRESHOLD = 1000.0
# Drift above a unit's own background that raises an alarm, and estimates that mark a contaminated area.
DRIFT_ALARM = 1000.0
REGION_LEVEL = 100.0
# Deepest zoom level of the map tiles.
TILE_ZOOMS = 10
# Severity range and exponent: ((clip(cpm, lo, hi) - lo) / (hi - lo)) ** exponent.
SEVERITY_LO = 1000.0
SEVERITY_HI = 50000.0
SEVERITY_EXPONENT = 0.6

# Log-scale guard: non-positive readings become this value.
LOG_FLOOR = 0.1

# Field frames: hourly from the start of the period, each over a trailing two-hour window,
# the last one at 2020-04-10 23:00; the end state looks back four hours from the period's end.
FRAME_START = datetime(2020, 4, 6, 0, 0, 0)
FRAME_END = datetime(2020, 4, 10, 23, 0, 0)
FRAME_STEP = timedelta(hours=1)
FRAME_WINDOW = timedelta(hours=2)
END_STATE_WINDOW = timedelta(hours=4)

# Grid: nodes along lon and lat, both box edges included.
GRID_NX = 140
GRID_NY = 110

# Gaussian kernel: width, nearest-point mask and support mask.
SIGMA = 0.008
MAX_DIST = 0.018
MIN_SUPPORT = 0.35
SUPPORT_FLOOR = 1e-12

# Point weights and deadbands by source.
STATIC_WEIGHT = 1.6
MOBILE_WEIGHT = 1.0
STATIC_DEADBAND = 2.5
MOBILE_DEADBAND = 4.5

# Colour scales: quantiles and floors by mode.
SERIES_QUANTILE = 0.99
PEAK_QUANTILE = 0.999
SCALE_FLOOR = {"excess": 6.0, "raw": 20.0}
MODES = ("raw", "excess")

# Reach of the bounded approximation, in kernel widths.
BOUNDED_REACH_SIGMAS = 8.0

# User handles that mean "no user".
MISSING_USER_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Handles, in lower case and without outer white space, that name nobody.
NO_PERSON = ("", "na", "n/a", "nan", "null", "none")

# Length of the time pieces that split one sensor's series for running sums and ranks.
SERIES_PIECE = timedelta(minutes=10)
