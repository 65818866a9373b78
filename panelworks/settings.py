"""Run parameters shared by the jobs.

The values are the defaults of a run; every job takes them as arguments so a
caller can override them without touching module state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Survey years every delivered panel must cover.
EXPECTED_YEARS: tuple[int, ...] = (2010, 2012, 2014, 2016, 2018, 2019, 2021, 2022, 2023)
# Years accepted by the integrity rule beyond the expected ones.
EXTENDED_YEARS: tuple[int, ...] = (2024, 2025, 2026)
# The five-year window used by trends, rank movement and dashboards.
WINDOW_YEARS: tuple[int, ...] = (2018, 2019, 2021, 2022, 2023)
# The snapshot year used by rankings, clustering, peers and drivers.
SNAPSHOT_YEAR = 2023

# Relative tolerance of the composition and share-bound rules.
TOLERANCE = 0.01
# Decimals of the *_rounded share columns.
ROUND_DECIMALS = 4
# Weights of the priority score: ALICE share, poverty share, ln(1+ALICE count), ln(1+poverty count).
SCORE_WEIGHTS: tuple[float, float, float, float] = (0.35, 0.35, 0.15, 0.15)
# Minimum share of panel keys an external table must match to be joined.
MIN_MATCH_RATE = 0.5
# Documents shorter than this many characters are flagged as low on text.
MIN_TEXT_CHARS = 800
TOP_N = 10
PEER_COUNT = 10
PCA_COMPONENTS = 3
CLUSTER_KS: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)
KMEANS_RESTARTS = 20
CONTAMINATION = 0.05
SEED = 42
RIDGE_ALPHA = 1.0
# Trees of the driver models; larger forests cost proportionally more.
FOREST_TREES = 300
PERMUTATION_REPEATS = 8

# Warning texts of a run.
LOW_TEXT_WARNING = "PDF extraction limited; consider OCR (approval required)."
DRIVERS_OFF_WARNING = "Driver analysis skipped: use_external_features_in_driver_analysis=false"
DRIVERS_NO_FEATURES_WARNING = "No driver models: the enriched panel has no external measure that is allowed"
DRIVERS_NO_SNAPSHOT_WARNING = "No driver models: the snapshot year has no rows"
DRIVERS_NO_DELTAS_WARNING = "No driver models of changes: no area has two years in a row"

# Approval modes and the status a newly recommended dataset receives under each.
MODE_STATUS = {
    "auto_reject": "rejected_or_pending",
    "noninteractive_ui": "pending_user_input",
    "noninteractive_prompt": "pending_user_input",
    "interactive": "pending_user_input",
}
STATUSES: tuple[str, ...] = ("approved", "pending_user_input", "rejected_or_pending")


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one batch run."""

    expected_years: tuple[int, ...] = EXPECTED_YEARS
    window_years: tuple[int, ...] = WINDOW_YEARS
    snapshot_year: int = SNAPSHOT_YEAR
    tolerance: float = TOLERANCE
    weights: tuple[float, float, float, float] = SCORE_WEIGHTS
    min_match_rate: float = MIN_MATCH_RATE
    min_text_chars: int = MIN_TEXT_CHARS
    top_n: int = TOP_N
    peer_count: int = PEER_COUNT
    target_county: str | None = None
    seed: int = SEED
    mode: str = "auto_reject"
    drivers_enabled: bool = False
    feature_allowlist: tuple[str, ...] = field(default_factory=tuple)
