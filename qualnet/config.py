"""Run configuration of one data cycle."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CycleConfig:
    """Parameters of a post-processing run.

    previous_version, current_version
        Data-cycle labels compared by the cycle-change check and stamped on
        thresholds and totals.
    borrow_pairs
        (target, source) check applications: the target takes the threshold
        that the source application has at the same site.
    flag1_app
        Review application whose 'Continue to flag' decisions are kept when
        review decisions are normalised.
    expected_pattern, expected_apps
        Check applications whose violations are expected (regex and list).
    denom_mult
        Multiplier of the monthly persons ratio (persons per 10,000).
    least_concordance
        Share of persons on problem lists who should have an encounter diagnosis too.
    outlier_p, outlier_tail
        Tail probability and side of the outlier cut-offs.
    """

    previous_version: str = "v58"
    current_version: str = "v59"
    borrow_pairs: tuple[tuple[str, str], ...] = (
        ("uc_procedures_srcid_rows", "uc_procedures_rows"),
    )
    flag1_app: str = "studyqa"
    expected_pattern: str = "^dc_.*_pts_"
    expected_apps: tuple[str, ...] = ("uc_labs_units_rows",)
    denom_mult: int = 10000
    outlier_p: float = 0.9
    outlier_tail: str = "both"
    lookback_days: int = 365
    least_concordance: float = 0.75
    extra: dict = field(default_factory=dict)


DEFAULT = CycleConfig()
