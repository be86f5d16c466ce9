"""Business parameters, centralized so that they are easy to review and override."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


class ParameterError(ValueError):
    """Raised when a job is given an invalid parameter."""


@dataclass(frozen=True)
class Assumptions:
    """Assumptions about the extracts used to compute the KPIs.

    Attributes:
        vat_rate: VAT rate included in the ERP's selling price.
        months_covered: length of the period over which the shop counted `total_sales`.
        ratio_min: a price of at most this multiple of the purchase price is implausible.
        ratio_max: a price above this multiple of the purchase price is implausible.
    """

    vat_rate: float = 0.20
    months_covered: float = 1.0
    ratio_min: float = 1.05
    ratio_max: float = 3.0

    def __post_init__(self) -> None:
        if self.vat_rate < 0:
            raise ParameterError("vat_rate must not be negative")
        if self.months_covered <= 0:
            raise ParameterError("months_covered must be positive")
        if self.ratio_min >= self.ratio_max:
            raise ParameterError("ratio_min must be below ratio_max")


@dataclass(frozen=True)
class OutlierLimits:
    """Thresholds for the statistical outlier detectors.

    Attributes:
        z_limit: a price whose absolute z-score exceeds this value is an outlier.
        fence_width: a price more than this many IQRs below Q1 or above Q3 is an outlier.
    """

    z_limit: float = 3.0
    fence_width: float = 1.5

    def __post_init__(self) -> None:
        if min(self.z_limit, self.fence_width) < 0:
            raise ParameterError("z_limit and fence_width must not be negative")


@dataclass(frozen=True)
class FeedPolicy:
    """Criteria for including feed entries in a digest.

    Attributes:
        window_days: entries dated more than this many days before their run are stale.
        min_scores: minimum score per theme; None accepts every entry of the theme.
        default_min_score: minimum score for themes not listed in `min_scores`.
        salvage: whether to include entries recovered from malformed pages.
        summary_length: maximum number of code points of a summary to display and score.
    """

    window_days: int = 7
    min_scores: Mapping[str, int | None] = field(
        default_factory=lambda: {"dependances": None, "recherche": 6}
    )
    default_min_score: int = 3
    salvage: bool = False
    summary_length: int = 400

    def __post_init__(self) -> None:
        if min(self.window_days, self.summary_length) < 0:
            raise ParameterError("window_days and summary_length must not be negative")


DEFAULT_ASSUMPTIONS = Assumptions()
DEFAULT_FEED_POLICY = FeedPolicy()
DEFAULT_LIMITS = OutlierLimits()
DEFAULT_SEED = 42
